"""Test that language identification falls back to weaker signals as needed, on synthetic pages."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import avg, expr, lit

from tests.compare import dataset_folder
from tests.llm.texts import with_conflicting_columns
from tremorlake.llm import corpus
from tremorlake.llm.language_id import UNDETERMINED, fit_text_model, identify_languages
from tremorlake.session import create_small_dataframe

GERMAN = "der Hund und die Katze sind nicht für das schöne Haus"
ENGLISH = "the dog and the cat are with this thing that was here"
FRENCH = "le chien et les chats sont dans une belle maison où été"
PAGE_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (GERMAN, "de"),
        (ENGLISH, "EN"),
        (FRENCH, "fr"),
        (None, "fr"),
        (GERMAN, None),
    ]
    return fit_text_model(
        create_small_dataframe(spark, rows, "text string, lang string")
    )


def test_combines_text_markup_and_url_signals(spark, model, any_size):
    cases = [
        ("de", "http://a.example.org/", f'<html lang="en"><p>{GERMAN}</p>'),
        (
            "de",
            None,
            f"<script>{ENGLISH * 9}</script><nav>{ENGLISH}</nav><!-- {ENGLISH} -->Katze",
        ),
        ("de", None, "sch&ouml;ne f&#252;r"),
        ("de", None, f"<p>{ENGLISH} " * 50 + f"<p>{GERMAN} " * 20_000),
        ("fr", None, "<HTML class=x LANG='fr-CA'>404"),
        ("fr", None, '<meta content="fr" http-equiv="Content-Language">404'),
        ("fr", "https://unseen.fr/", "404"),
        ("de", "HTTPS://user@WWW.HAUS.COM.:8080/x", None),
        ("de", "http://shop.haus.com/", ""),
        ("fr", "http://fr.haus.com/", "404"),
        ("fr", "http://unseen.co.ma/", "404"),
        ("en", "http://unseen.test/", '<html lang="xx">'),
        (UNDETERMINED, "no address", "<p>12:30</p>"),
        (UNDETERMINED, None, None),
        *[("de", "http://www.haus.com/", GERMAN)] * 30,
        *[("fr", "http://fr.haus.com/", FRENCH)] * 8,
        *[("fr", f"http://site{n}.co.ma/", FRENCH) for n in range(10)],
        *[("en", f"http://site{n}.com/", ENGLISH) for n in range(80)],
    ]
    pages_df = create_small_dataframe(
        spark, [(n, *case[1:]) for n, case in enumerate(cases)], PAGE_SCHEMA
    )
    actual_df = identify_languages(
        with_conflicting_columns(pages_df, "votes", "host"), model, ["page_id", "votes"]
    )
    rows = sorted(actual_df.collect())

    assert [row.language for row in rows] == [case[0] for case in cases]
    assert (rows[0].text_language, rows[0].declared_language) == ("de", "en")
    assert (rows[7].host, rows[7].text_language, rows[7].votes) == (
        "www.haus.com",
        None,
        "mine",
    )
    assert (
        rows[0].confidence
        > rows[7].confidence
        > rows[8].confidence
        > rows[13].confidence
        == 0
    )


def test_page_is_excluded_from_its_own_prior(spark, model):
    pages_df = create_small_dataframe(
        spark, [(1, "http://a.test/", "d"), (2, "http://b.example/", "d")], PAGE_SCHEMA
    )
    low_smoothing_row, high_smoothing_row = (
        identify_languages(pages_df, model, smoothing=s).first()
        for s in (0.001, 1000.0)
    )
    assert low_smoothing_row.confidence == pytest.approx(
        high_smoothing_row.confidence, abs=1e-5
    )


def test_identifies_held_out_snippets_from_text_only(spark):
    docs = corpus.documents(spark, dataset_folder("sf0.01"))
    snippets_df = docs.filter("doc_id % 2 = 1").select(
        "lang",
        lit(None).cast("string").alias("url"),
        expr("left(text, 400)").alias("html"),
    )
    actual_df = identify_languages(
        snippets_df, fit_text_model(docs.filter("doc_id % 2 = 0")), ["lang"]
    )
    assert actual_df.agg(avg(expr("int(lang = language)"))).first()[0] > 0.97


def test_handles_empty_inputs(spark, model):
    assert (
        identify_languages(
            create_small_dataframe(spark, [], PAGE_SCHEMA), model
        ).count()
        == 0
    )
    empty_model = fit_text_model(
        create_small_dataframe(spark, [], "text string, lang string")
    )
    page_df = create_small_dataframe(
        spark, [(None, "http://a.de/", GERMAN)], PAGE_SCHEMA
    )
    assert identify_languages(page_df, empty_model).first().language == UNDETERMINED
