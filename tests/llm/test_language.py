from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from carestrata.llm import jobs
from carestrata.llm.language.evidence import (
    extract_document_evidence,
    extract_page_evidence,
)
from carestrata.llm.language.fusion import drop_unidentified, identify_languages
from carestrata.llm.language.text_model import TextModel, train_text_model
from carestrata.sources.extracts import read_extract
from tests.llm.corpus import SYLLABLES, documents, generate_text, table
from tests.support import collect_records, collect_sorted_tuples

LANGUAGE_SIGNALS_SCHEMA = "name string, text string, declared string, host string"
# This word is equally frequent in every language's training data, so it cannot identify a language by itself.
AMBIGUOUS_TEXT = "kiwi"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rows = [
        (
            f"{generate_text(seed, 400, language).encode()[:1500].decode(errors='ignore')} {AMBIGUOUS_TEXT}",
            language,
        )
        for language in SYLLABLES
        for seed in range(20)
    ]
    return train_text_model(
        documents(
            spark,
            [*rows, ("unlabelled", None), (None, "EN-gb")],
            "text string, lang string",
        )
    )


def languages(spark, model, rows) -> dict[str, str]:
    predictions_df = identify_languages(
        documents(spark, rows, LANGUAGE_SIGNALS_SCHEMA), model
    )
    return {
        row.name: row.language for row in predictions_df.dropna(subset="name").collect()
    }


def make_host_rows(
    language: str, host_template: str, n_rows: int, declared: str | None = None
) -> list[tuple]:
    return [
        (None, generate_text(seed, 30, language), declared, host_template.format(seed))
        for seed in range(n_rows)
    ]


def test_each_evidence_type_resolves_ambiguous_text(spark, model):
    rows = [
        *make_host_rows("en", "big.example.com", 120),
        *make_host_rows("de", "forum.example.com", 12),
        *make_host_rows("fr", "blog{}.journal.co.uk", 15),
        *make_host_rows("fr", "site{}.example", 15),
        ("corpus", AMBIGUOUS_TEXT, None, None),
        ("declaration", AMBIGUOUS_TEXT, "DE-at", None),
        ("host", AMBIGUOUS_TEXT, None, "Forum.example.com"),
        ("domain", AMBIGUOUS_TEXT, None, "new.journal.co.uk"),
        ("learned suffix", AMBIGUOUS_TEXT, None, "new.example"),
        ("country suffix", AMBIGUOUS_TEXT, None, "new.de"),
        ("clear text", generate_text(1, 30, "fr"), "de", "big.example.com"),
    ]
    assert languages(spark, model, rows) == {
        "corpus": "en",
        "declaration": "de",
        "host": "de",
        "domain": "fr",
        "learned suffix": "fr",
        "country suffix": "de",
        "clear text": "fr",
    }


def test_declared_language_shared_by_all_pages_is_uninformative(spark, model):
    rows = [
        *make_host_rows("de", "a{}", 60, declared="en"),
        *make_host_rows("en", "b{}", 20, declared="en"),
    ]
    assert languages(
        spark, model, [*rows, ("doubtful", AMBIGUOUS_TEXT, "en", None)]
    ) == {"doubtful": "de"}


def test_handles_edge_case_rows(spark, model):
    long_text = generate_text(1, 1000, "de") + " " + generate_text(2, 200_000, "fr")
    texts = {
        "null": None,
        "empty": "",
        "digits": "12 + 3",
        "other script": "это совсем другой язык",
        "long": long_text,
    }
    rows = [(name, text, "de", "example.de") for name, text in texts.items()] + [
        ("twice", generate_text(3, 20), "", "")
    ] * 2
    predictions_df = identify_languages(
        documents(spark, rows, LANGUAGE_SIGNALS_SCHEMA), model
    )
    assert collect_sorted_tuples(
        predictions_df.select("name", "language", "accepted", "salt")
    ) == [
        ("digits", "und", False, "extra"),
        ("empty", "und", False, "extra"),
        ("long", "fr", True, "extra"),
        ("null", "und", False, "extra"),
        ("other script", "und", False, "extra"),
        ("twice", "en", True, "extra"),
        ("twice", "en", True, "extra"),
    ]
    assert identify_languages(
        documents(spark, [], LANGUAGE_SIGNALS_SCHEMA), model
    ).isEmpty()


def test_tie_resolves_to_first_language_code(spark):
    uniform_model = TextModel(("aa", "bb"), np.ones((2, 1 << 16), np.float32))
    assert languages(spark, uniform_model, [("tie", "any words", None, None)]) == {
        "tie": "aa"
    }


def test_untrained_model_returns_undetermined_language(spark):
    untrained_model = train_text_model(documents(spark, [], "text string, lang string"))
    assert untrained_model.likelihoods(pa.array([b"words"]))[
        "likelihood"
    ].to_pylist() == [[1.0]]
    assert languages(
        spark, untrained_model, [("any", "words", "en", "example.uk")]
    ) == {"any": "und"}


def test_only_unidentified_documents_are_dropped(spark, model):
    rows = [
        (1, generate_text(1, 20), None),
        (1, "404", "a"),
        (None, generate_text(2, 20, "de"), "a"),
        (None, None, None),
    ]
    docs_df = documents(spark, rows, "doc_id long, text string, source string")
    assert collect_sorted_tuples(
        drop_unidentified(docs_df, model)
    ) == collect_sorted_tuples(docs_df.filter("length(text) > 3"))


def test_extracts_text_declared_language_and_host_from_pages(spark):
    rows = [
        (
            "HTTP://me@Www.Example.FR.:80/a",
            "<HTML class=x LANG=fr-CA><nav>menu</nav><p>oui<script>'<p>no'</script>",
        ),
        (
            "no address",
            '<meta content="de" http-equiv="Content-Language"><!-- nein -->ja&nbsp;',
        ),
        (None, None),
    ]
    evidence_df = spark.createDataFrame(rows, "url string, html string").select(
        extract_page_evidence()
    )
    assert collect_sorted_tuples(
        evidence_df.selectExpr("trim(text)", "declared", "host")
    ) == [
        (None, None, None),
        ("ja", "de", ""),
        ("oui", "fr-CA", "www.example.fr"),
    ]


def test_accuracy_on_held_out_documents(spark, sample_dir):
    docs_df = read_extract(spark, sample_dir, "documents")
    held_out_df = docs_df.filter("doc_id % 3 = 0").select(
        "lang", *extract_document_evidence()
    )
    predictions_df = identify_languages(
        held_out_df, train_text_model(docs_df.filter("doc_id % 3 != 0"))
    )
    assert (
        predictions_df.selectExpr("avg(int(accepted AND language = lang))").first()[0]
        >= 0.98
    )


def test_job_covers_all_documents_and_pages(spark, sample_dir):
    actual = {
        (row["doc_id"], row["page_id"]): row["language"]
        for row in collect_records(jobs.corpus_languages(spark, sample_dir))
    }
    expected = {
        (row["doc_id"], None): row["lang"] for row in table(sample_dir, "documents")
    }
    expected |= {
        (None, row["page_id"]): row["url"].split("/")[3]
        for row in table(sample_dir, "pages")
    }
    assert (
        actual.keys() == expected.keys()
        and np.mean([actual[key] == expected[key] for key in expected]) >= 0.98
    )
