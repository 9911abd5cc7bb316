"""Test main-text extraction. All pages are synthetic."""

import html
import re
import time

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.ml.functions import array_to_vector

from jobsift.llm.labelled_pages import generate_labelled_pages
from jobsift.llm.main_text import (
    extract_main_text,
    labelled_blocks,
    predict_main_texts,
    main_text_report,
    train_block_tree,
)
from jobsift.llm.text_blocks import FEATURES, page_blocks
from tests.llm.support import LONG_TEXT, executed_plan, generate_text
from tests.support import assert_rows, table_rows

FIRST, SECOND, OTHER = (" ".join(generate_text(seed, 60).split()) for seed in range(3))
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/a>About us</a><li><a href=/b>News</a></ul>"
)
STORY = f"<h1>A title</h1><p>{FIRST}<p>Yes.</p><h2>More</h2><p>{SECOND} <a href=/c>source</a></p>"
LAYOUTS = {
    "elements": f"""<header><h1><a href=/>Site</a></h1></header><nav>{LINKS}</nav><div id=cookieBar><p>{OTHER}</div>
        <main><article>{STORY}<div class="ad-slot">{OTHER}</div><footer>Filed today</footer></article>
        <section id=comments><article><p>{OTHER * 5}</p></article></section></main>
        <aside><p>{OTHER}</p></aside><form><p>{OTHER}</p><button>Go</button></form><footer>{OTHER}</footer>""",
    "classes": f"""<div class=menu>{LINKS}</div><div class=post>{STORY}</div><div class=sidebar><p>{OTHER}</p></div>
        <div class=comment><div class=content><p>{OTHER * 5}</p></div></div><div id=footer>Made by us</div>""",
    "bare": f"""<div>{LINKS}</div><div>Buy our things today and save a lot</div><div>{STORY}</div>
        <div><div><a href=/u>reader</a></div><p>{OTHER}</p></div><div>All text is ours. Write to us.</div>""",
    "wrapped": f"""<body class=has-sidebar><form><div class=with-sidebar><nav>{LINKS}</nav>
        <article>{STORY}</article></div></form>""",
    "site name": f"<div><h1>Our site</h1></div><div class=site-header>{OTHER}</div><div>{STORY}</div>",
    "long menu": f"<div>{LINKS * 100}</div><article>{STORY}</article>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>Made by us</table>",
}


@pytest.fixture(scope="module")
def model_path(tmp_path_factory):
    return str(tmp_path_factory.mktemp("blocks") / "tree")


@pytest.fixture(scope="module")
def tree(spark, model_path):
    return train_block_tree(generate_labelled_pages(spark), model_path)


def test_held_out_predictions_match_spark_ml(spark, tree, model_path):
    held_out_df = labelled_blocks(generate_labelled_pages(spark, range(10_000, 10_200)))
    model = DecisionTreeClassificationModel.load(model_path).setFeaturesCol("vector")
    rows = model.transform(
        held_out_df.withColumn("vector", array_to_vector("features"))
    ).collect()
    predictions = tree.classify(np.array([row.features for row in rows]))
    assert predictions.tolist() == [row.prediction == 1 for row in rows]
    assert np.mean(predictions == [row.label for row in rows]) > 0.97


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_hand_written_layouts(tree, layout):
    assert predict_main_texts([LAYOUTS[layout]], tree) == [
        f"A title {FIRST} Yes. More {SECOND} source"
    ]


def test_extracts_article_text_from_corpus_pages(spark, sample_dir):
    def extract_article(page):
        markup = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in table_rows(sample_dir, "pages")
    ]
    assert_rows(
        main_text_report(spark, sample_dir), [(*page, len(page[2])) for page in pages]
    )


def test_page_blocks_returns_text_and_neighbour_features():
    texts, features = page_blocks(
        "<title>no</title><script>a='</p>'</script><P> in<b>line</B>&nbsp;&amp;lt;\n&#x1F642;<br>b<!-- c --><![odd]>"
        "<div hidden>no</div><div><a href=/>link</a></div>a < b"
    )
    assert texts == ["inline &lt; 🙂 b", "link", "a < b"]
    link_features = dict(zip(FEATURES, features[1]))
    assert [link_features[name] for name in FEATURES[:6]] == [1, 1, 4, 0, 3, 0]


@pytest.mark.parametrize(
    "piece", ["<div>x</span>", "<b><li>x", "<a b='", "<!--x", "<a ", "&#" + "9" * 5000]
)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    page_blocks("<p>text</p>" + piece * (200_000 // len(piece)))
    assert time.process_time() - start_time < 5


def test_handles_edge_case_rows_without_a_shuffle(spark, tree):
    long_article = " ".join(LONG_TEXT.split())
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav>", ""),
        (FIRST, FIRST),
        (f"<article><p>{LONG_TEXT}<a hre", long_article),
    ]
    rows = [(None, page, "old", 1) for page, _ in cases] * 2
    result_df = extract_main_text(
        spark.createDataFrame(
            rows, "page_id long, html string, text string, features int"
        ),
        tree,
    )
    assert "Exchange" not in executed_plan(result_df)
    assert_rows(result_df, [(None, text, 1) for _, text in cases] * 2)


def test_empty_input_returns_no_rows(spark, tree):
    assert (
        extract_main_text(spark.createDataFrame([], "html string"), tree).collect()
        == []
    )
