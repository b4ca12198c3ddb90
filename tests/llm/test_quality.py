"""Test quality metrics against a Python reference, and each rule on synthetic low-quality text."""

import random
import re
from collections import Counter

from cohortmart.llm import queries
from cohortmart.llm.quality import THRESHOLDS, Threshold, evaluate_quality
from cohortmart.plain_sql import load_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    assert_input_columns_preserved,
    make_documents_df,
    make_document_rows,
    generate_text,
)
from tests.support import multiset, get_query_plan, run_sql


def reference_base_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_random_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A ", "a\n", "b\r\n", " \n", "#|🙂 ", "\t"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(200)]
    long_text = f"{generate_text(100_000, 1)} {generate_text(50, 1)}"
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, long_text, "x " * 5, "x " * 6, "x\n" * 50_000, *texts]
    )
    docs_df = make_documents_df(spark, rows, "n_words", "kept")
    result_df = evaluate_quality(docs_df)
    actual = assert_input_columns_preserved(
        result_df, docs_df, *result_df.columns[-12:]
    )
    assert multiset((r.doc_id, *r[-12:-7]) for r in actual) == multiset(
        (doc_id, *reference_base_metrics(text or "")) for doc_id, text in rows
    )


def test_each_rule_rejects_violations_and_bounds_are_inclusive(spark):
    words = generate_text(100, "clean").split()
    lines = [" ".join(words[n : n + 10]) for n in range(0, 100, 10)]
    cases = {
        " ".join(words): [],
        " ".join(words[:10]): [],
        " ".join(words[:9]): ["word_count"],
        None: ["word_count"],
        " ".join(words[:45] + words[:5]): [],
        " ".join(words[:44] + words[:5]): ["repeated_phrases"],
        " ".join("abcdefghijkl"): ["word_length"],
        " ".join(word * 5 for word in words[:20]): ["word_length"],
        " ".join(words) + "#" * 10: [],
        " ".join(words) + "#" * 11: ["symbols"],
        " ".join(words[:30]).upper(): ["capitals"],
        " ".join(f"word{n}" for n in range(49)): [],
        " ".join(f"word{n}" for n in range(50)): ["stop_words"],
        "\nmenu\n".join(lines): ["repeated_lines"],
        "\n".join(f"• {line}" for line in lines): ["bullet_lines"],
        "...\n".join(lines): ["ellipsis_lines"],
    }
    assert {name for failed_rules in cases.values() for name in failed_rules} == {
        t.name for t in THRESHOLDS
    }
    actual = evaluate_quality(
        make_documents_df(spark, list(enumerate(cases)))
    ).collect()
    assert {r.text: (r.failed_rules, r.kept) for r in actual} == {
        text: (failed_rules, not failed_rules) for text, failed_rules in cases.items()
    }


def test_handles_custom_thresholds_and_empty_corpus(spark):
    thresholds = [Threshold("finnish", "n_stop_words", per="n_words", low=0.5)]
    result_df = evaluate_quality(
        make_documents_df(spark, [(1, "Ja talo"), (2, "the house")]), thresholds, ["ja"]
    )
    assert [row.doc_id for row in result_df.filter("kept").collect()] == [1]
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()


def test_report_runs_in_one_native_pass_and_matches_sql_and_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    report_df = queries.quality_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange|Generate", get_query_plan(report_df))
    rows, (columns, expected) = report_df.collect(), run_sql(
        data_dir, load_sql("base_quality")
    )
    assert (report_df.columns[:7], multiset(row[:7] for row in rows)) == (
        columns,
        multiset(expected),
    )
    assert not any(row.kept and row.base_failed for row in rows)
    labels = dict(run_sql(data_dir, "SELECT doc_id, quality FROM labels")[1])
    label_matches = [
        r.kept == labels[r.doc_id]
        for r in rows
        if r.doc_id in labels and not r.base_failed
    ]
    assert sum(label_matches) > 0.99 * len(label_matches)
