"""All pages and URLs in these tests are synthetic."""

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, index_by_key
from txguard.llm import web_pages
from txguard.llm.language import fit_text_model, identify_languages
from txguard.llm.queries import page_languages

ENGLISH = "the weather is fine and the children would rather play with their friends"
GERMAN = "das wetter ist schön und die kinder möchten lieber mit ihren freunden spielen"


def pages(spark, rows):
    records = (dict(zip(("page_id", "url", "html"), row)) for row in rows)
    return create_df(spark, records, "page_id bigint, url string, html string")


def create_labelled_df(spark, *rows):
    return create_df(
        spark,
        ({"lang": lang, "text": text} for lang, text in rows),
        "lang string, text string",
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = (
        ("en", f"{ENGLISH} " * 200),
        ("DE", f"{GERMAN} " * 200),
        (None, GERMAN),
        ("", "x"),
        ("en", None),
    )
    return fit_text_model(with_conflicting_columns(create_labelled_df(spark, *rows)))


def evaluate_expression(spark, expression: str, texts) -> list:
    rows = (
        create_df(spark, ({"x": text} for text in texts), "x string")
        .selectExpr("x", expression)
        .collect()
    )
    return [dict(rows)[text] for text in texts]


def test_extracts_host_domain_and_tld_from_url(spark):
    parts_by_url = {
        "HTTPS://me:pw@Shop.Example.co.uk.:8080/a@b?c": (
            "shop.example.co.uk",
            "example.co.uk",
            "uk",
        ),
        "www.example.de/x": ("www.example.de", "example.de", "de"),
        "//localhost": ("localhost", "localhost", ""),
        "http:///path": (None, None, ""),
        None: (None, None, ""),
    }
    host = web_pages.extract_host("x")
    expression = f"struct({host} AS a, {web_pages.extract_domain(host)} AS b, {web_pages.extract_tld(host)} AS c)"
    assert evaluate_expression(spark, expression, parts_by_url) == list(
        parts_by_url.values()
    )


def test_extracts_declared_language_and_visible_text_from_html(spark):
    declarations = {
        "<HTML class=a LANG='de-AT'>": "de",
        '<html xml:lang="FR">': "fr",
        '<html><meta content="es, en" http-equiv="Content-Language">': "es",
        '<html lang="english"><p lang="de">': None,
    }
    assert evaluate_expression(
        spark, web_pages.extract_declared_language("x"), declarations
    ) == list(declarations.values())
    html = [
        '<script>a="</p>"</script><nav>menu</nav><!-- <b> -->caf&eacute;&amp;1 < 2<p>b<style>open',
        "<a " * 100_000,
    ]
    assert [
        text.split()
        for text in evaluate_expression(
            spark, web_pages.extract_visible_text("x"), html
        )
    ] == [
        ["cafe", "1", "<", "2", "b"],
        [],
    ]


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(
    spark, model, no_broadcasts
):
    crawl = [
        (f"http://big.example.com/{n}", f'<html lang="en">{ENGLISH}')
        for n in range(120)
    ]
    crawl += [
        (f"http://de.example.com/{n}", f'<html lang="de">{GERMAN}') for n in range(30)
    ]
    crawl += [
        (f"http://h{n}.beispiel.com/", f'<html lang="de">{GERMAN}') for n in range(30)
    ]
    expected = {
        ("http://de.example.com/", f'<html lang="de">{ENGLISH}'): "en",
        ("http://new.example.org/", '<html lang="de">'): "de",
        ("http://de.example.com/", '<html lang="tlh">'): "de",
        ("http://new.beispiel.com/", ""): "de",
        ("http://new.example.com/", ""): "en",
        ("http://unseen.at/", "12345"): "de",
        (None, None): "en",
    }
    rows = [(page_id, *page) for page_id, page in enumerate([*expected, *crawl])]
    predictions = index_by_key(
        identify_languages(with_conflicting_columns(pages(spark, rows)), model),
        "page_id",
    )
    assert [
        predictions[page_id]["language"] for page_id in range(len(expected))
    ] == list(expected.values())
    assert (
        predictions[6]["confidence"] == pytest.approx((121 + 4) / (181 + 8))
        and predictions[6]["text_language"] is None
    )


def test_page_is_excluded_from_its_own_prior(spark, model):
    (row,) = identify_languages(
        pages(spark, [(1, "http://a.example.com", ENGLISH)]), model
    ).collect()
    assert (row.language, row.host_language) == ("en", "de")


def test_handles_edge_case_pages_empty_input_and_untrained_model(spark, model):
    rows = [(None, "::", f"{GERMAN} " * 20_000), (1, "", ENGLISH), (1, "", ENGLISH)]
    result = identify_languages(pages(spark, rows), model)
    assert sorted(result.select("language", "page_id").collect()) == [
        ("de", None),
        ("en", 1),
        ("en", 1),
    ]
    assert identify_languages(pages(spark, []), model).isEmpty()
    untrained_result = identify_languages(
        pages(spark, rows), fit_text_model(create_labelled_df(spark))
    )
    assert (
        untrained_result.dtypes == result.dtypes
        and [row.language for row in untrained_result.collect()] == [None] * 3
    )


def test_page_languages(spark, data_dir):
    """Check accuracy against the language in each sample page's URL path, which the operator does not use as a signal."""
    ground_truth = spark.read.parquet(f"{data_dir}/pages.parquet").selectExpr(
        "page_id", "split(url, '/')[3] AS truth"
    )
    result = page_languages(spark, data_dir).join(ground_truth, "page_id", "full")
    combined_accuracy, text_accuracy = result.selectExpr(
        "avg(int(language <=> truth))", "avg(int(text_language <=> truth))"
    ).first()
    assert combined_accuracy >= text_accuracy >= 0.97
