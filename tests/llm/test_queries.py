"""Tests for the corpus queries on the sample tables."""

import html
import re
import zlib
from collections import Counter

import pandas as pd
import pytest

from farehouse.llm import queries, queries_sql
from farehouse.llm.warc import sha1_base32
from tests.support import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def read(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


@pytest.mark.parametrize("name", ["embedding_duplicates", "text_duplicates"])
def test_query_matches_reference_sql(spark, sample, name):
    assert (
        assert_matches_sql(
            getattr(queries, name)(spark, sample),
            getattr(queries_sql, name.upper()),
            sample,
        )
        > 0
    )


def test_page_texts_extracts_article_text(spark, sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br|b)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = (
        read(sample, "pages").set_index("page_id").html.map(extract_article).to_dict()
    )
    assert (
        dict(collect_sorted_rows(queries.page_texts(spark, sample), "page_id", "text"))
        == expected
    )


def test_language_accuracy_on_held_out_set(spark, sample):
    result = (
        queries.document_languages(spark, sample)
        .drop("spans")
        .toPandas()
        .merge(read(sample, "documents"))
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.97


def test_toxicity_error_rates_on_held_out_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = (
        queries.toxicity_scores(spark, data_dir)
        .toPandas()
        .merge(read(data_dir, "labels"))
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    positive_rates = result[result.held_out].groupby("toxic").predicted.mean()
    assert positive_rates[0] <= 0.01 and positive_rates[1] >= 0.85


def test_no_duplicate_long_passages_remain(spark, sample):
    texts = [
        text.lower().split()
        for (text,) in collect_sorted_rows(
            queries.texts_without_repeats(spark, sample), "text"
        )
    ]
    passage_counts = Counter(
        hash(tuple(text[i : i + 50])) for text in texts for i in range(len(text) - 49)
    )
    assert max(passage_counts.values()) == 1


def test_source_mix_is_within_one_block_of_targets(spark, sample):
    sources = (
        queries.source_mix(spark, sample)
        .toPandas()
        .groupby("source")
        .agg({"taken": "sum", "target": "first"})
    )
    assert (sources.taken - sources.target).abs().max() <= 128
    assert sources.target.sum() == pytest.approx(
        read(sample, "documents").text.str.split().str.len().sum()
    )


def test_archived_pages_have_correct_sizes_and_digests(spark, sample):
    payloads = read(sample, "pages").set_index("page_id").html.str.encode("utf-8")
    result = collect_sorted_rows(
        queries.archived_pages(spark, sample),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert sorted(result) == sorted(
        (page_id, len(payload), sha1_base32(payload))
        for page_id, payload in payloads.items()
    )


def test_detects_verbatim_benchmark_contamination(spark, sample):
    items = read(sample, "benchmark").text
    docs = read(sample, "documents")
    verbatim_ids = {
        doc_id
        for doc_id, text in zip(docs.doc_id, docs.text)
        if any(item in text for item in items)
    }
    flagged_ids = {
        doc_id
        for (doc_id,) in collect_sorted_rows(
            queries.benchmark_leaks(spark, sample).where("contaminated"), "doc_id"
        )
    }
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
