"""Test source mixing against reference budget redistribution and sort-based sampling."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from stayscope.errors import ConfigurationError, TooLargeError
from stayscope.llm.jobs import plan_source_mix
from stayscope.llm.mixing import (
    measure_documents,
    build_mix_report,
    mix_sources,
    plan_mix,
)
from stayscope.settings import PARAMETER_ROWS
from tests.helpers import collect_by_key, records
from tests.llm.samples import (
    assert_columns_passed_through,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.sample_data import read_rows


def redistribute_budget(sizes, weights, budget):
    targets = {}
    while remaining := [
        source for source in sizes if source not in targets and weights.get(source)
    ]:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, remaining)
        )
        capped = {
            src: 3 * sizes[src]
            for src in remaining
            if scale * weights[src] > 3 * sizes[src]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return dict.fromkeys(sizes, 0) | targets


def test_sampled_sizes_are_close_to_targets_on_dataset(spark, medium_dir):
    docs_by_id = {row["doc_id"]: row for row in read_rows(medium_dir, "documents")}
    actual = collect_by_key(plan_source_mix(spark, medium_dir), "doc_id")
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc_id, doc in docs_by_id.items():
        row, size = actual[doc_id], len(doc["text"].encode().split())
        assert row["size"] == size and row["taken"] in (0, size, 2 * size, 3 * size)
        sizes[doc["source"]] += size
        sampled_sizes[doc["source"]] += row["taken"]
        max_doc_sizes[doc["source"]] = max(max_doc_sizes[doc["source"]], size)
    targets = redistribute_budget(
        sizes, {source: 1 + i % 3 for i, source in enumerate(sorted(sizes))}, 1
    )
    assert {row["source"]: row["target"] for row in actual.values()} == pytest.approx(
        targets
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


def test_thresholds_match_sort_based_sampling_and_are_monotonic(spark):
    source = "CASE WHEN id % 50 = 0 THEN NULL WHEN id % 3 = 0 THEN STRING(id % 4) ELSE 'hot' END"
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "'' AS text", f"{source} AS source"
    )
    measured_df = measure_documents(docs_df, size=col("doc_id") % 97)
    weights = {"hot": 1, None: 5, "0": 2, "1": 0.5, "2": 0, "absent": 9}
    budgets = [0.1, 0.11, 1, 5]
    plan = collect_by_key(
        plan_mix(measured_df, weights, budgets).select("origin.*", "*"),
        "source",
        "budget",
    )
    rows = sorted(
        records(measured_df.select("origin.*", "*")), key=lambda row: row["draw"]
    )
    sizes = {source: row["source_size"] for (source, _), row in plan.items()}
    for source in sizes:
        source_rows = [row for row in rows if row["source"] == source]
        plan_rows = [plan[source, budget] for budget in budgets]
        assert plan_rows == sorted(
            plan_rows, key=lambda plan_row: (plan_row["epochs"], plan_row["threshold"])
        )
        for plan_row in plan_rows:
            assert plan_row["target"] == pytest.approx(
                redistribute_budget(sizes, weights, plan_row["budget"])[source]
            )
            running_totals = [0, *accumulate(row["size"] for row in source_rows * 3)]
            sampled_size = sum(
                r["size"] * (plan_row["epochs"] + (r["draw"] < plan_row["threshold"]))
                for r in source_rows
            )
            assert abs(sampled_size - plan_row["target"]) == min(
                abs(n - plan_row["target"]) for n in running_totals
            )


def test_edge_case_copy_counts_match_report_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["Z", "a", "Ａ", "\U0001d400", None]
    rows = [
        (i, generate_text(i, rng.randint(1, 40)), None, rng.choice(sources))
        for i in range(200)
    ]
    rows += [(200, None, None, "a"), (201, "", None, "a"), (None, "no id", None, None)]
    rows += [(202, generate_text(0, 50_000), None, "Z"), rows[0], rows[0]]
    docs_df = with_clashing_columns(documents(spark, rows))
    report = records(build_mix_report(docs_df, (1, 2, 3), budget=0.1))
    assert len(report) == len(rows)
    targets = {row["source"]: row["target"] for row in report}
    assert [targets[source] / targets["Z"] for source in sources] == pytest.approx(
        [1, 2, 3, 1, 2]
    )
    mixed_rows = records(mix_sources(docs_df.repartition(3), (1, 2, 3), budget=0.1))
    expected = Counter(
        (row["doc_id"], epoch) for row in report for epoch in range(row["copies"])
    )
    assert Counter((row["doc_id"], row["epoch"]) for row in mixed_rows) == expected
    assert_columns_passed_through(mixed_rows)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_corpus_has_zero_target_and_sampled_size(spark, texts):
    report_df = build_mix_report(documents(spark, texts), [1]).select("target", "taken")
    assert report_df.collect() == [(0, 0)] * len(texts)


def test_rejects_negative_weights_and_too_many_sources(spark, set_limit):
    docs_df = documents(spark, [(i, "word", None, str(i)) for i in range(3)])
    with pytest.raises(ConfigurationError):
        mix_sources(docs_df, {"0": -1})
    set_limit(PARAMETER_ROWS, 2)
    with pytest.raises(TooLargeError):
        mix_sources(docs_df, [1])
