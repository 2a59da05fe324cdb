"""Compare reports with a brute-force Python reference on tables with ties, duplicates, empty clusters and date gaps."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from statistics import fmean, stdev

import numpy as np
import pyarrow as pa
import pytest

from outskirts.operators.precedents import find_nearest_neighbors
from outskirts.queries import (
    clusters,
    detection,
    evaluation,
    features,
    files,
    monitoring,
)
from outskirts.queries.inputs import Inputs
from outskirts.schema import CONNECTION_FEATURES
from tests import brute_force as slow
from tests.comparing import assert_same_rows

K_VALUES = range(20, 101, 10)


class ReferenceResults:
    """Train and test rows scored with one saved model. ``once`` and ``alarms`` hold deduplicated test connections."""

    def __init__(self, data_dir, name):
        self.space, self.centers = slow.load_saved_model(data_dir, name)
        self.all_train, self.all_test = (
            slow.read(data_dir, f"{split}_connections") for split in ("train", "test")
        )
        self.train, self.test = self._assigned(self.all_train), self._assigned(
            self.all_test
        )
        self.members = grouped(self.train, "prediction")
        thresholds = [
            get_max_distance(self.members[cluster])
            for cluster in range(len(self.centers))
        ]
        for row in self.test:
            row["excess"] = row["dist"] - thresholds[row["prediction"]]
        self.once = {row["conn_id"]: row for row in self.test}
        self.alarms = filter_anomalies(self.once.values())
        one_hot_names = [
            f"{name}={value}"
            for name, categories in self.space.lists.items()
            for value in categories
        ]
        self.slot_names = [*CONNECTION_FEATURES.numeric, *one_hot_names]

    def _assigned(self, rows):
        rows = self.space.scorable(rows)
        vectors = self.space.vectors(rows)
        unscaled = slow.FeatureSpace(self.space.spec, self.space.lists).vectors(rows)
        return [
            row
            | {
                "day": row["received_at"].date(),
                "vector": vector,
                "raw": raw,
                "prediction": cluster,
                "dist": dist,
            }
            for row, vector, raw, cluster, dist in zip(
                rows, vectors, unscaled, *slow.nearest(vectors, self.centers)
            )
        ]

    def causes(self, row):
        center = self.centers[row["prediction"]]
        squared_diffs = (row["vector"] - center) ** 2
        for index in sorted(range(len(center)), key=lambda i: -squared_diffs[i]):
            expected = center[index] * self.space.stds[index]
            yield self.slot_names[index], row["raw"][index], expected, squared_diffs[
                index
            ] / squared_diffs.sum()


def grouped(rows, name):
    groups = defaultdict(list)
    for row in rows:
        if row[name] is not None:
            groups[row[name]].append(row)
    return groups


def values(rows, name):
    return [row[name] for row in rows if row[name] is not None]


def filter_anomalies(rows):
    return [row for row in rows if row["excess"] > 0]


def get_max_distance(rows):
    return max(values(rows, "dist"), default=0.0)


def commonest(items):
    counts = Counter(items)
    return min(counts, key=lambda item: (-counts[item], item), default=None)


@pytest.fixture(scope="module")
def worked(odd_dir):
    return cache(lambda name: ReferenceResults(odd_dir, name))


@pytest.fixture(scope="module")
def k40(worked):
    return worked("k40")


@pytest.fixture
def check(spark, odd_dir):
    def assert_query_matches(query, expected):
        assert expected
        result = query(spark, odd_dir).toArrow()
        assert_same_rows(
            result, pa.table(list(map(list, zip(*expected))), names=result.column_names)
        )

    return assert_query_matches


def test_top_anomalies(check, k40):
    expected = []
    columns = ("conn_id", "host_id", "service", "prediction", "dist", "excess")
    for day, rows in grouped(k40.alarms, "day").items():
        top_rows = sorted(rows, key=lambda row: (-row["excess"], row["conn_id"]))[:20]
        expected += [
            (day, rank, *map(row.get, columns))
            for rank, row in enumerate(top_rows, start=1)
        ]
    assert len(expected) < len(k40.alarms)
    check(detection.top_anomalies, expected)


def test_explain_anomalies_and_alarm_causes(check, k40):
    causes = [
        (row["conn_id"], rank, *cause)
        for row in k40.alarms
        for rank, cause in zip((1, 2, 3), k40.causes(row))
    ]
    check(detection.explain_anomalies, causes)

    alarms_by_top_cause = defaultdict(list)
    for conn_id, _, feature, observed, expected, share in causes[::3]:
        alarms_by_top_cause[
            feature, "above" if observed > expected else "below"
        ].append((share, observed, conn_id))
    summary = []
    for cause, alarms in alarms_by_top_cause.items():
        shares, observed, ids = zip(*alarms)
        summary.append(
            (*cause, len(ids), fmean(shares), min(observed), max(observed), min(ids))
        )
    check(detection.alarm_causes, summary)


def test_host_summary(check, k40):
    expected = []
    for host, rows in grouped(k40.once.values(), "host_id").items():
        times = values(filter_anomalies(rows), "received_at")
        service = commonest(values(filter_anomalies(rows), "service"))
        time_range = min(times, default=None), max(times, default=None)
        expected.append(
            (host, len(rows), len(times), len(times) / len(rows), *time_range, service)
        )
    check(detection.host_anomaly_summary, expected)


def test_model_swap_diff(check, worked):
    expected = []
    for conn_id in set(values(worked("old_k40").alarms, "conn_id")) ^ set(
        values(worked("k40").alarms, "conn_id")
    ):
        rows = [worked(name).once.get(conn_id, {}) for name in ("old_k40", "k40")]
        statuses = [
            "unscored" if not row else "anomaly" if row["excess"] > 0 else "normal"
            for row in rows
        ]
        expected.append((conn_id, *statuses, *(row.get("dist") for row in rows)))
    check(detection.model_swap_diff, expected)


def test_model_votes(check, worked):
    votes = defaultdict(list)
    for k in K_VALUES:
        for row in worked(f"k{k}").alarms:
            votes[row["conn_id"]].append(k)
    check(
        detection.model_votes,
        [(conn_id, len(ks), ks, len(ks) >= 5) for conn_id, ks in votes.items()],
    )


def test_unseen_categories(check, k40):
    expected = []
    deduplicated = {row["conn_id"]: row for row in k40.all_test}.values()
    for field, categories in k40.space.lists.items():
        for value, rows in grouped(deduplicated, field).items():
            if value not in categories:
                times = values(rows, "received_at")
                hosts = set(values(rows, "host_id"))
                seen_in_train = value in values(k40.all_train, field)
                expected.append(
                    (
                        field,
                        value,
                        len(rows),
                        len(hosts),
                        min(times),
                        max(times),
                        seen_in_train,
                    )
                )
    check(monitoring.unseen_categories, expected)


def test_feature_drift(check, k40):
    rows_by_day = grouped(
        [
            row | {"day": row["received_at"].date()}
            for row in slow.complete(k40.all_test)
        ],
        "day",
    )
    expected = []
    complete_train = slow.complete(k40.all_train)
    for field in CONNECTION_FEATURES.numeric:
        train = values(complete_train, field)
        mean, std, low, high = fmean(train), stdev(train), min(train), max(train)
        for day, rows in rows_by_day.items():
            test = values(rows, field)
            shift = (fmean(test) - mean) / std if std else None
            out_of_range = sum(not low <= x <= high for x in test)
            expected.append(
                (day, field, len(test), fmean(test), mean, std, shift, out_of_range)
            )
    check(monitoring.feature_drift, expected)


def test_cluster_share_drift(check, k40):
    expected = []
    for day, rows in grouped(k40.test, "day").items():
        for cluster in range(40):
            cluster_rows = grouped(rows, "prediction")[cluster]
            shares = len(cluster_rows) / len(rows), len(k40.members[cluster]) / len(
                k40.train
            )
            mean_dist = fmean(values(cluster_rows, "dist")) if cluster_rows else None
            expected.append(
                (
                    day,
                    cluster,
                    len(cluster_rows),
                    *shares,
                    mean_dist,
                    len(filter_anomalies(cluster_rows)),
                )
            )
    check(monitoring.cluster_share_drift, expected)


def test_rolling_thresholds(check, k40):
    expected = []
    rows_by_cluster = grouped(k40.train + k40.test, "prediction")
    for day, rows in grouped(k40.test, "day").items():
        for cluster, cluster_rows in grouped(rows, "prediction").items():
            history = [
                row
                for row in rows_by_cluster[cluster]
                if 1 <= (day - row["day"]).days <= 7
            ]
            threshold = get_max_distance(history)
            anomalies = [row for row in cluster_rows if row["dist"] > threshold]
            expected.append(
                (
                    day,
                    cluster,
                    len(history),
                    threshold,
                    len(cluster_rows),
                    len(anomalies),
                )
            )
    check(monitoring.rolling_threshold_detection, expected)


def test_leave_one_day_out_alarms(check, k40):
    expected = []
    for day, rows in grouped(k40.train, "day").items():
        baseline = grouped(
            [row for row in k40.train if row["day"] != day], "prediction"
        )
        flagged = [
            row["prediction"]
            for row in rows
            if row["dist"] > get_max_distance(baseline[row["prediction"]])
        ]
        expected.append(
            (day, len(rows), len(flagged), len(set(flagged)), len(flagged) / len(rows))
        )
    check(monitoring.leave_one_day_out_alarms, expected)


def test_quantile_thresholds(check, k40):
    expected = []
    test_by_cluster = grouped(k40.test, "prediction")
    for cluster in range(40):
        distances = sorted(values(k40.members[cluster], "dist"))
        for permille in (950, 990, 999, 1000):
            threshold = [0.0, *distances][-(-len(distances) * permille // 1000)]
            labels = [
                row["label"]
                for row in test_by_cluster[cluster]
                if row["dist"] > threshold
            ]
            expected.append(
                (
                    cluster,
                    permille,
                    len(distances),
                    threshold,
                    len(labels),
                    labels.count("benign"),
                )
            )
    check(monitoring.quantile_thresholds, expected)


def test_dated_folder_windows(check, odd_dir):
    expected = []
    for split in ("train", "test"):
        lines_by_day = grouped(slow.read(odd_dir, f"{split}_lines"), "folder_date")
        for base_date, lag in [(day, lag) for day in lines_by_day for lag in (1, 2, 3)]:
            day = base_date - timedelta(lag)
            names = values(lines_by_day[day], "file_name")
            expected.append(
                (
                    f"/{split}",
                    base_date,
                    lag,
                    f"/{split}/{day:%Y/%m/%d}/*",
                    len(set(names)),
                    len(names),
                )
            )
    check(files.dated_folder_windows, expected)


def test_dataset_size(check, k40):
    expected = []
    for name, rows in (("train", k40.all_train), ("test", k40.all_test)):
        records = [
            tuple(map(row.get, CONNECTION_FEATURES.columns))
            for row in slow.complete(rows)
        ]
        expected.append(
            (
                name,
                len(rows),
                len(rows),
                len(records),
                len(set(records)),
                len(set(records)) >= 100,
            )
        )
    check(features.dataset_size, expected)


def test_cluster_profiles(check, k40):
    expected = []
    for cluster, center in enumerate(k40.centers):
        rows = k40.members[cluster]
        means = np.mean(values(rows, "raw"), axis=0) if rows else [None] * len(center)
        for index, (name, coordinate, std, mean) in enumerate(
            zip(k40.slot_names, center, k40.space.stds, means)
        ):
            expected.append(
                (cluster, index, name, coordinate, coordinate * std, len(rows), mean)
            )
    check(clusters.cluster_profiles, expected)


def test_choose_cluster_count(check, worked):
    def compute_score(rows, k):
        return (
            sum(
                fmean(values(cluster_rows, "dist"))
                for cluster_rows in grouped(rows, "prediction").values()
            )
            / k
        )

    expected = []
    for k in K_VALUES:
        train = worked(f"k{k}").train
        test = worked(f"k{k}").test
        dist = np.array(values(train, "dist"))
        n_empty = k - len(set(values(train, "prediction")))
        expected.append(
            (
                f"k{k}",
                k,
                dist.sum(),
                dist @ dist,
                n_empty,
                compute_score(train, k),
                compute_score(test, k),
            )
        )
    best = min(expected, key=lambda model: model[5])
    check(
        clusters.choose_cluster_count, [(*model, model is best) for model in expected]
    )


def test_classify_by_cluster_label(check, k40):
    cluster_labels = {
        cluster: commonest(values(k40.members[cluster], "label") or ["unknown"])
        for cluster in range(40)
    }
    expected = [
        (label, predicted_label, count, count / len(rows))
        for label, rows in grouped(k40.test, "label").items()
        for predicted_label, count in Counter(
            cluster_labels[row["prediction"]] for row in rows
        ).items()
    ]
    check(evaluation.classify_by_cluster_label, expected)


def test_label_entropy(check, worked):
    expected = []
    for name in ("old_k40", *(f"k{k}" for k in K_VALUES)):
        label_counts = [
            list(Counter(values(rows, "label")).values())
            for rows in worked(name).members.values()
        ]
        total = sum(map(sum, label_counts))
        entropy = (
            sum(
                count * math.log(sum(counts) / count)
                for counts in label_counts
                for count in counts
            )
            / total
        )
        expected.append(
            (
                name,
                total,
                entropy,
                sum(max(counts, default=0) for counts in label_counts) / total,
            )
        )
    check(evaluation.cluster_label_entropy, expected)


def test_recall_by_label(check, k40):
    expected = []
    for label, rows in grouped(k40.all_test, "label").items():
        scored = grouped(k40.test, "label")[label]
        detected = len(filter_anomalies(scored))
        in_train = label in values(k40.all_train, "label")
        expected.append(
            (
                label,
                len(rows),
                len(scored),
                detected,
                detected / len(scored) if scored else None,
                in_train,
            )
        )
    check(evaluation.recall_by_label, expected)


def test_anomaly_nearest_neighbors(check, k40):
    labelled = sorted(
        (row for row in k40.train if row["label"] is not None),
        key=lambda row: row["conn_id"],
    )
    classes = [
        [row for row in labelled if (row["label"] == "benign") == is_benign]
        for is_benign in (True, False)
    ]
    nearest = [
        slow.nearest(
            np.array(values(k40.alarms, "vector")), np.array(values(rows, "vector"))
        )
        for rows in classes
    ]
    expected = [
        (
            row["conn_id"],
            row["prediction"],
            classes[0][benign_index]["conn_id"],
            benign_dist,
        )
        + (
            classes[1][attack_index]["conn_id"],
            attack_dist,
            classes[1][attack_index]["label"],
        )
        for row, benign_index, benign_dist, attack_index, attack_dist in zip(
            k40.alarms, *nearest[0], *nearest[1]
        )
    ]
    check(detection.anomaly_precedents, expected)


def test_nearest_neighbors_are_independent_of_tile_size_and_empty_without_candidates(
    spark, odd_dir
):
    inputs = Inputs(spark, odd_dir)
    model = inputs.deployed_model()
    query_df = inputs.test.filter("conn_id BETWEEN 50500 AND 50600").distinct()
    reference_df = inputs.train.selectExpr("*", "protocol_type AS kind")
    untiled, tiled = (
        find_nearest_neighbors(query_df, reference_df, model, "conn_id", size)
        for size in (10_000, 16)
    )
    assert_same_rows(tiled, untiled)
    assert find_nearest_neighbors(
        query_df, reference_df.limit(0), model, "conn_id"
    ).isEmpty()


def test_traffic_map(check, k40):
    rows = slow.complete(k40.all_train)
    cluster_by_id = {row["conn_id"]: row["prediction"] for row in k40.train}
    vectors = slow.FeatureSpace.fitted(rows).vectors(rows)
    _, sigma, components = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    components = np.array(
        [component * np.sign(max(component, key=abs)) for component in components[:2]]
    )
    coords = (vectors - vectors.mean(axis=0)) @ components.T
    var_ratios = sigma[:2] ** 2 / (sigma @ sigma)
    expected = [
        (row["conn_id"], *xy, *var_ratios, cluster_by_id.get(row["conn_id"]))
        for row, xy in zip(rows, coords)
    ]
    check(clusters.traffic_map, expected)


def test_traffic_features(check, k40):
    def match_rate(rows, name, value):
        return fmean(row[name] == value for row in rows)

    valid = [
        row
        for row in k40.all_train
        if None not in map(row.get, ("host_id", "started_at", "service", "flag"))
    ]
    expected = []
    for row, seconds in [(row, seconds) for row in valid for seconds in (2, 3600)]:
        window_start = row["started_at"] - timedelta(seconds=seconds)
        window = [
            other
            for other in valid
            if window_start <= other["started_at"] <= row["started_at"]
        ]
        host, service = (
            [other for other in window if other[name] == row[name]]
            for name in ("host_id", "service")
        )
        error_rates = [
            match_rate(rows, "flag", flag)
            for flag in ("no_reply", "refused")
            for rows in (host, service)
        ]
        same_srv = match_rate(host, "service", row["service"])
        diff_host = 1 - match_rate(service, "host_id", row["host_id"])
        expected.append(
            (
                row["conn_id"],
                seconds,
                len(host),
                len(service),
                *error_rates,
                same_srv,
                1 - same_srv,
                diff_host,
            )
        )
    check(features.derive_traffic_features, expected)
