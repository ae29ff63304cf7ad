from __future__ import annotations

import numpy as np
import pandas as pd
from pytest import approx

from propensity.operators import separation
from propensity.runtime import WINDOW_ROWS
from tests.support import brute_force_ks, settings


def test_ks_is_exact_and_counts_individual_scores_only_near_peak(spark, monkeypatch):
    rng = np.random.default_rng(0)
    scores = rng.random(2000)
    labels = (rng.random(2000) < scores).astype(int)
    groups = {
        "even": (scores, labels),
        "inverted": (1 - scores, labels),
        "crowded": (0.5 + scores / 1e6, labels),
        "beyond": (100 * scores - 80, labels),
        "one class": (scores, 0 * labels),
    }
    scores_pdf = pd.concat(
        pd.DataFrame({"kind": kind, "score": s, "y": y})
        for kind, (s, y) in groups.items()
    )
    original_ks_of_tally = separation.ks_of_tally
    tally_row_counts = []

    def spy_ks_of_tally(tally):
        tally_row_counts.append(tally.table.where("kind = 'even'").count())
        return original_ks_of_tally(tally)

    monkeypatch.setattr(separation, "_BANDS", 128)
    monkeypatch.setattr(separation, "ks_of_tally", spy_ks_of_tally)
    with settings(spark, {WINDOW_ROWS.setting: "5000"}):
        actual = separation.ks_by_group(
            spark.createDataFrame(scores_pdf), ["kind"], "y"
        )
    assert actual.pop(("one class",)) is None and tally_row_counts[0] < 600
    assert actual == approx(
        {(kind,): brute_force_ks(*groups[kind]) for kind in list(groups)[:-1]}
    )
