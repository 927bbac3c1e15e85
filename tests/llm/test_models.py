import random

import pytest

import corpus_pipeline
from postline.llm.main_text import extract_main_text, main_text
from postline.llm.toxicity import score, train
from tests.llm.rows import documents, frame, prose

ARTICLE = "<h1>A &amp; B</h1><p>First   long paragraph\n of the story, with a <a href=x>link</a> in it.<br>More.<p>Short.</p><ul><li>One</li></ul>"
TEXT = "A & B\n\nFirst long paragraph of the story, with a link in it. More.\n\nShort.\n\nOne"
MENU = "<nav><ul><li><a href=/>Home</a></li></ul></nav><header><p>The site of long names and long slogans</p></header>"
AROUND = [
    ("<html><body>" + MENU + "<article>", "</article><footer>&copy; all of us</footer></body></html>"),
    ("<body><div class='cookie-notice'>We use cookies, a lot of them, always.</div><div id=story>", "</div><div class=sidebar><p>Other things to read</p></div>"),
    ("<main><aside>Aside</aside><form><label>Mail</label></form><div><section>", "</section></div><div id='comments'><p>I disagree with this long story</p></div></main>"),
    ("<script>var t='</p><p>no';</script><style>p{}</style><!-- <p>gone</p> --><article>", ""),
]


@pytest.mark.parametrize("before, after", AROUND)
def test_main_text_of_layouts(before, after):
    assert main_text(before + ARTICLE + after) == TEXT


def test_main_text_of_broken_markup():
    pick = random.Random(5)
    pieces = ["<p>", "</div>", "<![foo", "<![CDATA[x]]>", "<!DOCTYPE", "<a href='", "&#xZZ;", "&#0;", "<", "text ", "</", "<?x", "<table>", "<b", ">", "<!--", "]]>"]
    for _ in range(3000):
        assert isinstance(main_text("".join(pick.choices(pieces, k=12))), str)


def test_extraction_of_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "<p> </p>"), (4, "plain words"), (4, "plain words"), (None, "<p>x" * 3000)]
    pages = spark.createDataFrame([(i, h, "kept") for i, h in rows], "page_id long, html string, text string")
    found = extract_main_text(pages, keep=("page_id",)).collect()
    assert [r.text for r in found][:5] == ["", "", "", "plain words", "plain words"] and len(found) == 6
    assert found[5].text == "\n\n".join(["x"] * 3000)


# Invented insults, so that only the training rows say what is toxic.
INSULTS = ["grumblewort", "snotfungle", "blatherskite"]


def labelled(seed, insults):
    pick = random.Random(seed)
    rows = []
    for i in range(240):
        words = prose(seed * 1000 + i, pick.randrange(5, 60))
        if i % 4 == 0:
            words.insert(pick.randrange(len(words)), pick.choice(insults))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_toxicity_of_unseen_and_gapped_insults(spark):
    schema = "doc_id long, text string, toxic int"
    model = train(spark.createDataFrame([*labelled(1, INSULTS), (-1, None, 1), (-2, "x", None)], schema))
    gapped = ["grum.ble.wort", "snotxfungle", "b l a t h e r s k i t e", "Blatherskites!"]
    for insults in (INSULTS, gapped):
        found = score(spark.createDataFrame(labelled(2, insults), schema), model).collect()
        assert sum((r.score >= 0.5) == r.toxic for r in found) >= 0.97 * len(found)
    odd = score(frame(spark, documents()), model).collect()
    assert len(odd) == len(documents()) and all(0 <= r.score < 0.5 for r in odd)


def test_model_without_both_classes(spark):
    model = train(spark.createDataFrame([(1, "a b", 0)], "doc_id long, text string, toxic int"))
    assert all(r.score < 0.5 for r in score(frame(spark, documents()), model).collect())


def test_pipeline_keeps_clean_documents(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns = docs.columns
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / stage.__name__)
        stage(spark, docs, small).write.parquet(path)
        docs = spark.read.parquet(path)
        assert docs.columns == columns
        assert 0.5 * before < docs.count() <= before
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert pieces.select("doc_id").distinct().count() == docs.count()


def test_pipeline_stages_take_odd_and_empty_tables(spark, small):
    odd = spark.createDataFrame(
        [(1, None, 0.5), (2, "", 0.5), (3, "one", None), (3, "one", 1.0), (None, "one", 1.0), (5, "word " * 9000, 2.0)],
        "doc_id long, text string, score double",
    )
    left = {"drop_toxic": 6, "drop_copies": 5, "drop_near_copies": 6, "drop_contaminated": 6}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, odd, small)
        assert kept.columns == odd.columns
        assert kept.count() == left[stage.__name__]
        assert stage(spark, odd.limit(0), small).count() == 0
    assert corpus_pipeline.pack(spark, odd, small).agg({"length": "sum"}).first()[0] > 9000
    assert corpus_pipeline.pack(spark, odd.limit(0), small).count() == 0
