"""Exact quantiles against numpy, with so few rows counted at once that the bounds matter."""

from __future__ import annotations

import numpy as np
import pytest

from ticketlens.functions import quantiles

SHARES = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.mark.parametrize("few_rows, margin", [(1_000_000, 1e-5), (300, 0.02)])
def test_quantiles_equal_numpys(spark, monkeypatch, few_rows, margin):
    monkeypatch.setattr(quantiles, "FEW_ROWS", few_rows)
    monkeypatch.setattr(quantiles, "MARGIN", margin)
    source = np.random.default_rng(4)
    groups = {"many": source.gamma(2, 9, 5000), "ties": source.integers(0, 4, 2000) / 2, None: source.normal(size=401), "one": np.array([7.5]), "few": source.normal(size=7)}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("many", None), ("few", float("nan")), ("none", None)]
    table = spark.createDataFrame(rows, "name string, hours double").repartition(5)
    found = {r["name"]: r for r in quantiles.exact_quantiles(table, "hours", SHARES, ["name"]).collect()}
    assert {name: r.observed for name, r in found.items()} == {name: len(values) for name, values in groups.items()}
    for name, values in groups.items():
        assert found[name].quantiles == pytest.approx(np.quantile(values, SHARES), abs=1e-12)
    whole = quantiles.exact_quantiles(table, "hours", SHARES).first()
    assert whole.quantiles == pytest.approx(np.quantile(np.concatenate(list(groups.values())), SHARES), abs=1e-12)
    assert tuple(quantiles.exact_quantiles(table.limit(0), "hours", SHARES).first()) == ([], 0)
