"""Validate job results against pandas reference implementations, independently of the reference SQL."""

from __future__ import annotations

import hashlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from propensity.plans import bins, evaluation, profiles, screening, splits
from propensity.plans.tables import KEY, LABEL, CONTINUOUS_FEATURES
from tests.support import brute_force_deciles, brute_force_ks, numbers_of, read_pandas


class Frames:
    def __init__(self, folder: str):
        self.a = read_pandas(folder, "campaign_a")
        self.b = read_pandas(folder, "campaign_b")
        combined_pdf = pd.concat(
            pdf[[KEY, LABEL]].assign(campaign=c)
            for c, pdf in zip("AB", [self.a, self.b])
        )
        self.labels = combined_pdf.rename(columns={LABEL: "label"})
        self.models, self.scores = (
            read_pandas(folder, f"candidate_{name}") for name in ("models", "scores")
        )
        self.scores["score"] = numbers_of(self.scores.prediction)
        self.catalog = read_pandas(folder, "feature_catalog")

    def declared(self, data_type: str) -> list[str]:
        return sorted(set(self.catalog.feature[self.catalog.data_type == data_type]))


def entropy_cuts(values: pd.Series, labels: pd.Series) -> list[float]:
    """Return up to four cut points, each maximizing information gain over all candidate midpoints."""
    x = values.dropna().to_numpy()
    y = labels[values.notna()].to_numpy()

    def impurity(mask: np.ndarray) -> float:
        weights = np.array(
            [(y[mask] == c).sum() / (2 * (y == c).sum()) for c in np.unique(y[mask])]
        )
        return -(weights * np.log2(weights / weights.sum())).sum()

    cuts = []
    for _ in range(4):
        gains, intervals = {}, np.searchsorted(cuts, x)
        for mask in (intervals == interval for interval in range(len(cuts) + 1)):
            distinct = np.unique(x[mask]) if mask.sum() >= len(x) // 5 else np.array([])
            for cut in (distinct[:-1] + distinct[1:]) / 2:
                gains[cut] = (
                    impurity(mask)
                    - impurity(mask & (x <= cut))
                    - impurity(mask & (x > cut))
                )
        if (best_gain := max(gains.values(), default=0)) > 1e-12:
            cuts = sorted(
                [
                    *cuts,
                    min(
                        cut for cut, gain in gains.items() if gain >= best_gain - 1e-12
                    ),
                ]
            )
    return cuts


def bin_feature(data: Frames, feature: str) -> tuple[list[float], pd.Series, pd.Series]:
    dev_values = numbers_of(data.a[feature])
    val_values = numbers_of(data.b[feature])
    cuts = entropy_cuts(dev_values, data.a[LABEL])
    return cuts, *(
        x.notna() * (1 + np.searchsorted(cuts, x)) for x in (dev_values, val_values)
    )


def sample_complement(data: Frames):
    sampled_pdf = data.scores.merge(data.models.query("standing == 'challenger'"))
    sampled_keys = set(zip(sampled_pdf.campaign, sampled_pdf[KEY]))
    rows = zip(data.labels.campaign, data.labels[KEY], data.labels.label)
    return [row for row in rows if row[:2] not in sampled_keys]


def scores_with_labels(data: Frames):
    joined = data.scores.merge(data.labels, how="left")
    status = np.select(
        [joined.label.isna(), joined.score.isna()], ["no_label", "no_score"], "ok"
    ).tolist()
    return zip(
        joined.model_id,
        joined.campaign,
        joined[KEY],
        joined.score,
        joined.label,
        status,
    )


def ks_by_route(data: Frames):
    champion = data.scores.dropna(subset="score").merge(
        data.models.query("standing == 'champion'")
    )
    routes = data.labels.assign(route_id=[*data.a.route_id, *data.b.route_id])
    for keys, group in champion.merge(routes).groupby(
        ["model_id", "route_id"], dropna=False
    ):
        yield *keys, len(group), group.label.sum(), brute_force_ks(
            group.score, group.label
        )


def mailing_depth(data: Frames):
    for keys, group in (
        data.scores.dropna(subset="score")
        .merge(data.labels)
        .groupby(["model_id", "campaign"])
    ):
        deciles = brute_force_deciles(group.score)
        for decile in np.unique(deciles):
            mailed = group.label[deciles >= decile]
            shares = len(mailed) / len(group), mailed.sum() / group.label.sum()
            yield *keys, decile, len(
                mailed
            ), mailed.sum(), *shares, mailed.mean() / group.label.mean()


def feature_ks_screen(data: Frames):
    for feature in data.declared("continuous"):
        x = numbers_of(data.a[feature]).dropna()
        y = data.a[LABEL][x.index]
        yield feature, len(x), y.sum(), brute_force_ks(x, y), brute_force_ks(-x, y)


def pair_risk_screen(data: Frames):
    for left_col, right_col in combinations(data.declared("categorical"), 2):
        dev_pairs, val_pairs = (
            pdf[left_col].fillna("") + "\n" + pdf[right_col].fillna("")
            for pdf in (data.a, data.b)
        )
        rates = data.a[LABEL].groupby(dev_pairs).mean()
        val_scores = val_pairs.map(rates).dropna()
        dev_ks = brute_force_ks(dev_pairs.map(rates), data.a[LABEL])
        val_ks = brute_force_ks(val_scores, data.b[LABEL][val_scores.index])
        yield left_col, right_col, len(rates), dev_ks, len(val_pairs) - len(
            val_scores
        ), val_ks


def features_with_min_levels(data: Frames):
    features_pdf = data.a[data.catalog.feature.unique()]
    counts = features_pdf.mask(features_pdf == "").apply(
        lambda values: values.nunique() + values.isna().any()
    )
    return counts[counts >= 9].items()


def holdout_risk_ks(data: Frames):
    pdf = data.a.assign(
        draw=[hashlib.md5(b"10:%d" % key).hexdigest()[:8] for key in data.a[KEY]]
    )
    pdf = pdf.assign(pair=pdf.segment.fillna("") + "\n" + pdf.channel.fillna(""))
    pdf = pdf.sort_values(["draw", KEY])
    dev = pdf[: int(0.8 * len(pdf))]
    val = pdf[int(0.8 * len(pdf)) :]
    for split_name, split_pdf in (("dev", dev), ("val", val)):
        scores = split_pdf.pair.map(dev.groupby("pair")[LABEL].mean()).dropna()
        ks = brute_force_ks(scores, split_pdf[LABEL][scores.index])
        yield split_name, len(split_pdf), split_pdf[LABEL].sum(), len(split_pdf) - len(
            scores
        ), ks


def entropy_bin_rates(data: Frames):
    for feature in data.declared("continuous"):
        cuts, dev_bins, val_bins = bin_feature(data, feature)
        for bin_no, bounds in enumerate(zip([None, None, *cuts], [None, *cuts, None])):
            dev = data.a[LABEL][dev_bins == bin_no]
            val = data.b[LABEL][val_bins == bin_no]
            yield feature, bin_no, *bounds, len(dev), dev.mean(), len(val), val.mean()


def binned_risk_encode(data: Frames):
    binned = [bin_feature(data, feature) for feature in CONTINUOUS_FEATURES]
    labels = data.a[LABEL]
    rates = (
        val_bins.map(labels.groupby(dev_bins).mean()).fillna(labels.mean())
        for _, dev_bins, val_bins in binned
    )
    return zip(data.b[KEY], *rates)


def campaign_drift(data: Frames):
    feature_types = {
        feature: data_type
        for data_type in ("categorical", "continuous")
        for feature in data.declared(data_type)
    }
    for feature, data_type in feature_types.items():
        if data_type == "categorical":
            baseline, current = data.a[feature].fillna(""), data.b[feature].fillna("")
        else:
            baseline, current = numbers_of(data.a[feature]), numbers_of(data.b[feature])
            ordered = np.sort(baseline.dropna())
            edges = [
                ordered[k * (len(ordered) - 1) // 10]
                for k in range(1, 10)
                if len(ordered)
            ]
            baseline, current = (
                x.notna() * (1 + np.searchsorted(edges, x)) for x in (baseline, current)
            )
        counts = pd.DataFrame(
            {"a": baseline.value_counts(), "b": current.value_counts()}
        ).fillna(0)
        shares = (counts + 0.5) / (counts + 0.5).sum()
        psi = ((shares.b - shares.a) * np.log(shares.b / shares.a)).sum()
        yield feature, data_type, len(counts), counts.b[counts.a == 0].sum(), psi


CASES = {
    splits.sample_complement: sample_complement,
    splits.holdout_risk_ks: holdout_risk_ks,
    evaluation.scores_with_labels: scores_with_labels,
    evaluation.ks_by_route: ks_by_route,
    evaluation.mailing_depth: mailing_depth,
    screening.feature_ks_screen: feature_ks_screen,
    screening.pair_risk_screen: pair_risk_screen,
    profiles.features_with_min_levels: features_with_min_levels,
    profiles.campaign_drift: campaign_drift,
    bins.entropy_bin_rates: entropy_bin_rates,
    bins.binned_risk_encode: binned_risk_encode,
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_pandas_reference(spark, tiny_dir, job):
    actual = job(spark, tiny_dir).toPandas()
    expected = pd.DataFrame(list(CASES[job](Frames(tiny_dir))), columns=actual.columns)
    assert len(expected) > 0
    actual, expected = (
        pdf.sort_values(list(pdf), ignore_index=True) for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-9
    )
