"""Quantiles of days to repayment against numpy over the expanded pair rows."""

import numpy as np

from loanbook.operators.distributions import LAG_QUANTILES, repayment_lag_quantiles


def test_quantiles_match_inverted_cdf(spark):
    # Weighted pair rows: (tenure, days_to_repay, w); one row stands for w pairs.
    rows = [
        (7, 1, 1), (7, 2, 1), (7, 3, 1), (7, 4, 1),  # a quantile falls exactly on a boundary
        (14, 5, 3), (14, 5, 2), (14, -2, 1), (14, 30, 4), (14, None, 6),  # ties, weights, undated pairs
        (30, 12, 1),  # a single pair
        (60, None, 2),  # no dated pair: no row
    ]
    wp = spark.createDataFrame(rows, "tenure int, days_to_repay int, w bigint")
    got = {r["tenure"]: r.asDict() for r in repayment_lag_quantiles(wp).collect()}

    expanded = {}
    for tenure, days, w in rows:
        if days is not None:
            expanded.setdefault(tenure, []).extend([days] * w)
    assert sorted(got) == sorted(expanded)
    for tenure, values in expanded.items():
        row = got[tenure]
        assert row["dated_pairs"] == len(values)
        assert row["min_days_to_repay"] == min(values)
        assert row["max_days_to_repay"] == max(values)
        for (num, den), name in LAG_QUANTILES:
            want = int(np.percentile(values, 100.0 * num / den, method="inverted_cdf"))
            assert row[name] == want, (tenure, name, row[name], want)
