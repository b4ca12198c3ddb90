"""Test exact shard sizes, contiguous slots, and the distributions behind a uniform shuffle."""

import re
import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from cohortmart.llm import queries
from cohortmart.llm.sharding import (
    build_communication_matrix,
    hypergeometric,
    shuffle_into_files,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    make_documents_df,
    make_document_rows,
    generate_text,
)
from tests.support import multiset, make_df, plans_run


def expected_shard_positions(num_rows, num_shards):
    return multiset((n % num_shards, n // num_shards) for n in range(num_rows))


@pytest.mark.parametrize(("copies", "shards"), [(0, 4), (1, 1), (1, 20), (9, 7)])
def test_assigns_each_row_a_unique_shard_and_slot(spark, copies, shards):
    rows = (
        make_document_rows([generate_text(30_000, "long"), *EDGE_CASE_TEXTS]) * copies
    )
    docs_df = make_documents_df(spark, rows, "shard", "slot")
    actual = assert_input_columns_preserved(
        shuffle_into_shards(docs_df, shards), docs_df, "shard", "slot"
    )
    assert multiset(row[:2] for row in actual) == multiset(rows)
    assert multiset(row[-2:] for row in actual) == expected_shard_positions(
        len(rows), shards
    )


def sample_hypergeometric(spark, num_good, num_bad, num_draws, num_samples):
    counts = [lit(n).cast("bigint") for n in (num_good, num_bad, num_draws)]
    return (
        spark.range(num_samples)
        .select(hypergeometric(*counts, col("id")))
        .toArrow()[0]
        .to_numpy()
    )


def test_samples_follow_hypergeometric_distribution(spark):
    observed_counts = Counter(sample_hypergeometric(spark, 7, 5, 8, 20_000))
    expected_pmf = {k: comb(7, k) * comb(5, 8 - k) / comb(12, 8) for k in range(3, 8)}
    assert {k: n / 20_000 for k, n in observed_counts.items()} == pytest.approx(
        expected_pmf, abs=0.01
    )
    samples = sample_hypergeometric(spark, 10**10, 3 * 10**10, 4800, 1000)
    assert (samples.mean(), samples.std()) == pytest.approx((1200, 30), abs=3)


def test_communication_matrix_has_exact_marginals_and_expected_variance(spark):
    source_sizes = {source: 40 for source in range(0, 300, 2)} | {7: 3001, 9: 1}
    sizes_df = make_df(spark, "source int, rows bigint", source_sizes.items())
    matrix = dict(build_communication_matrix(sizes_df, 299, 4, seed=1).collect())
    assert {source: sum(quotas) for source, quotas in matrix.items()} == source_sizes
    assert np.sum(list(matrix.values()), axis=0).tolist() == [2251, 2251, 2250, 2250]
    cells = [matrix[source] for source in range(0, 300, 2)]
    assert np.var(cells) == pytest.approx(40 * 1 / 4 * 3 / 4, rel=0.2)


def test_shuffle_randomizes_rows_and_files_preserve_slot_order(
    spark, tmp_path, large_plans
):
    input_df = spark.range(4000, numPartitions=5)
    sharded_df = shuffle_into_shards(input_df, 4, seed=1)
    assignments = np.array(sorted(sharded_df.collect()))
    assert np.abs(np.corrcoef(assignments.T) - np.eye(3)).max() < 0.06
    assert (np.diff(assignments[:, 1]) == 0).mean() == pytest.approx(1 / 4, abs=0.03)
    for seed in (1, 2):
        rerun_assignments = sorted(shuffle_into_shards(input_df, 4, seed).collect())
        assert np.array_equal(rerun_assignments, assignments) == (seed == 1)
    write_shards(sharded_df, str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=2").glob("*.parquet"))
    assert [
        slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()
    ] == list(range(1000))


def test_report_uses_only_native_operators(spark, sample_dir, sample_texts):
    with plans_run() as plans:
        rows = queries.shuffled_shards(spark, sample_dir).collect()
    assert not re.search(
        "Python|Arrow|ExistingRDD|NestedLoop|Cartesian", "".join(plans)
    )
    encoded_texts = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded_texts.items()
    ]
    assert multiset((*row[:4], row.grown_shard) for row in rows) == multiset(expected)
    assert multiset((row.shard, row.slot) for row in rows) == expected_shard_positions(
        len(rows), 16
    )


def test_report_positions_match_shard_file_contents(spark, sample_dir, sample_texts):
    report_df = queries.shuffled_shards(spark, sample_dir)
    texts_by_shard = {}
    for file in sorted(report_df.inputFiles()):
        texts = pq.read_table(file)["text"].to_pylist()
        texts_by_shard.setdefault(int(re.search(r"shard=(\d+)", file)[1]), []).extend(
            texts
        )
    assert sum(map(len, texts_by_shard.values())) == len(sample_texts)
    assert {
        row.doc_id: texts_by_shard[row.shard][row.slot] for row in report_df.collect()
    } == sample_texts


@pytest.mark.parametrize("copies", [0, 3])
def test_shuffle_into_files_matches_shuffle_into_shards(spark, tmp_path, copies):
    docs_df = make_documents_df(
        spark, make_document_rows(EDGE_CASE_TEXTS) * copies, "shard", "slot"
    )
    written_df = shuffle_into_files(docs_df, str(tmp_path / "out"), 5, seed=3)
    expected_df = shuffle_into_shards(docs_df, 5, seed=3)
    assert written_df.dtypes == expected_df.dtypes
    assert (
        written_df.sort("shard", "slot").collect()
        == expected_df.sort("shard", "slot").collect()
    )
