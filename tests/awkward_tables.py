"""Small edge-case test tables with nulls, ties, duplicates and extreme values.

All names, requests and malformed lines are synthetic.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "PassengerId,Survived,Pclass,FullName,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
START_TIME = datetime(2025, 3, 5)

# Includes one name in both NFC and NFD form, and two that sort differently in UTF-8 and UTF-16.
PORTS = ["Aby", "Aby", "aby", "Aby ", "", "Ås", "Ås", "Ａ", "\U0001f6a2", "O'\"\\"]
NEW_PORTS = [*PORTS, None, "Zed", "Ｂ", "\U0001f30a", "null"]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -7.5, 1e6]

_PASSENGER_FIELDS = {
    "pclass": pa.int32(),
    "full_name": pa.string(),
    "sex": pa.string(),
    "age": pa.float64(),
    "sibsp": pa.int32(),
    "parch": pa.int32(),
    "ticket": pa.string(),
    "fare": pa.float64(),
    "cabin": pa.string(),
    "embarked": pa.string(),
}
_ID = pa.int64()
_TIME = pa.timestamp("us")
_TEXT = pa.string()
_DOUBLE = pa.float64()
_NODE_TYPE = pa.struct(
    {
        "slot": pa.int32(),
        "threshold": _DOUBLE,
        "left_node": pa.int32(),
        "right_node": pa.int32(),
        "leaf_value": _DOUBLE,
    }
)
_LABELLED_FIELDS = {"passenger_id": _ID, "survived": pa.int32(), **_PASSENGER_FIELDS}
SCHEMAS = {
    "passengers": _LABELLED_FIELDS,
    "holdout_passengers": _LABELLED_FIELDS,
    "new_passengers": {
        **dict.fromkeys(["record_id", "batch_id", "passenger_id"], _ID),
        **_PASSENGER_FIELDS,
        **dict.fromkeys(["booked_at", "loaded_at"], _TIME),
    },
    "manifest_lines": {"line_id": _ID, "file_id": _ID, "line_text": _TEXT},
    "score_requests": {
        **dict.fromkeys(["request_id", "caller_id"], _ID),
        **dict.fromkeys(["sent_at", "received_at"], _TIME),
        "body": _TEXT,
    },
    "saved_models": {
        "model_version": _ID,
        "registered_at": _TIME,
        "model_family": _TEXT,
        "preprocessor": pa.struct(
            {
                **dict.fromkeys(["age_mean", "fare_mean"], _DOUBLE),
                **{
                    f"{name}_labels": pa.list_(_TEXT)
                    for name in ("pclass", "sex", "embarked")
                },
            }
        ),
        "classifier": pa.struct(
            {
                "intercept": _DOUBLE,
                "weights": pa.list_(_DOUBLE),
                "trees": pa.list_(
                    pa.struct({"tree_weight": _DOUBLE, "nodes": pa.list_(_NODE_TYPE)})
                ),
            }
        ),
    },
    "run_events": {
        **dict.fromkeys(["event_id", "run_id", "parent_run_id"], _ID),
        **dict.fromkeys(["run_name", "run_status"], _TEXT),
        "event_at": _TIME,
    },
    "fold_scores": {
        **dict.fromkeys(["score_id", "search_id"], _ID),
        "model_family": _TEXT,
        **dict.fromkeys(["setting_no", "fold_no"], pa.int32()),
        "params": _TEXT,
        "auc": _DOUBLE,
        "logged_at": _TIME,
    },
    "orders": {
        "o_orderkey": _ID,
        "o_orderstatus": _TEXT,
        "o_orderpriority": _TEXT,
        "o_totalprice": _DOUBLE,
    },
}


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def build(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "passengers": [
            _make_labelled_passenger(rng, i, PORTS) for i in range(-20, 280)
        ],
        "holdout_passengers": [
            _make_labelled_passenger(rng, 2**62 - i, NEW_PORTS) for i in range(120)
        ],
        "new_passengers": [_make_new_record(rng, i) for i in range(200)],
        "manifest_lines": [_make_manifest_line(rng, i) for i in range(300)],
        "score_requests": _add_duplicates(
            rng, [_make_request(rng, i) for i in range(250)]
        ),
        "saved_models": _make_saved_models(rng),
        "run_events": _add_duplicates(
            rng, [_make_run_event(rng, i) for i in range(90)]
        ),
        "fold_scores": _add_duplicates(rng, _make_fold_scores(rng)),
        "orders": [_make_order(rng, i) for i in range(40)],
    }


def _random_number(rng: random.Random, mean: float) -> float | None:
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.15
        else float(round(rng.uniform(0, 2) * mean))
    )


def _random_timestamp(rng: random.Random, days: int = 8) -> datetime:
    """Return a random timestamp on a half-hour boundary, so that ties occur.

    Occasionally returns 02:30 on a day when that time falls in New York's DST gap.
    """
    if rng.random() < 0.05:
        return datetime(2025, 3, 9, 2, 30)
    return START_TIME + timedelta(minutes=30 * rng.randrange(48 * days))


def _make_passenger_details(rng: random.Random, ports: list) -> dict:
    return {
        "pclass": rng.choice([1, 2, 2, 10, 10, -3, None]),
        "full_name": rng.choice([None, "", f"Name {rng.randrange(150)}"]),
        "sex": rng.choice(["male", "male", "female", "female", "Female", "", None]),
        "age": _random_number(rng, 30),
        "sibsp": rng.choice([0] * 12 + [1, 1, 1, 2, -1, None, 2**31 - 1]),
        "parch": rng.choice([0] * 12 + [1, 1, 3, None, 2**31 - 1]),
        "ticket": rng.choice(["CHARTER", None, "", "9", "10", str(rng.randrange(400))]),
        "fare": _random_number(rng, 40),
        "cabin": rng.choice([None, None, "A1", "A1 A2", f"B{rng.randrange(90)}"]),
        "embarked": rng.choice(ports),
    }


def _make_labelled_passenger(
    rng: random.Random, passenger_id: int, ports: list
) -> dict:
    details = _make_passenger_details(rng, ports)
    survived = int(rng.random() < (0.8 if details["sex"] == "female" else 0.25))
    label = rng.choice([None, 2, -1]) if rng.random() < 0.06 else survived
    return {"passenger_id": passenger_id, "survived": label, **details}


def _make_new_record(rng: random.Random, record_id: int) -> dict:
    return {
        "record_id": record_id,
        "batch_id": rng.choice([0, 0, -1, rng.randrange(40)]),
        "passenger_id": rng.choice([None, 7, rng.randrange(60), rng.randrange(60)]),
        **_make_passenger_details(rng, NEW_PORTS),
        "booked_at": rng.choice(
            [None, START_TIME, _random_timestamp(rng), _random_timestamp(rng)]
        ),
        "loaded_at": _random_timestamp(rng),
    }


def _make_manifest_line(rng: random.Random, line_id: int) -> dict:
    def sample_field(default, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else default

    int_cases = [
        "",
        '""',
        "+1",
        "-0",
        "007",
        '"1"',
        " 1",
        "1.0",
        "x",
        "2147483647",
        "2147483648",
    ]
    float_cases = [
        "",
        "1e2",
        "-.5",
        "5.",
        "+1E-2",
        "NaN",
        "1d",
        "0x1p3",
        "1 ",
        ".",
        "1e",
        "٣",
    ]
    string_cases = [
        "",
        '""',
        " ",
        '"a ""b"", c"',
        '""""',
        "a,b",
        '" x "',
        "#",
        "\\",
        '"a\\"',
        "Å",
    ]
    sex = rng.choice(["male", "female"])
    fields = [
        sample_field(
            str(line_id), [*int_cases, str(2**63 - 1), str(2**63), str(-(2**63))]
        ),
        sample_field(
            str(int(rng.random() < (0.8 if sex == "female" else 0.25))), int_cases
        ),
        sample_field(str(rng.randint(1, 3)), int_cases),
        sample_field('"Surname, Given"', string_cases),
        sample_field(sex, string_cases),
        sample_field(str(rng.randrange(70)), float_cases),
        sample_field("0", int_cases),
        sample_field("1", int_cases),
        sample_field("123", string_cases),
        sample_field("7.25", float_cases),
        sample_field("", string_cases),
        sample_field(rng.choice(["Aby", '"Bo"', '"C""o"', ""]), string_cases),
    ]
    record = ",".join(fields)
    truncated = record[
        : len(record) - rng.choice([1, 2, 3, rng.randrange(len(record))])
    ]
    line_cases = [
        HEADER,
        HEADER + " ",
        "",
        "  ",
        "\t",
        record + ",",
        "," * 11,
        truncated,
        truncated,
    ]
    text = rng.choice(line_cases) if rng.random() < 0.25 else record
    return {
        "line_id": line_id,
        "file_id": rng.choice([1, 1, -4, 2**40, line_id % 9]),
        "line_text": text,
    }


def _make_request(rng: random.Random, request_id: int) -> dict:
    payload = {
        "Pclass": rng.choice([1, 2, 2.0, "10", 4, "4.0", "4e0", -0.0]),
        "Sex": rng.choice(["male", "female", "FEMALE", "", "1", "true", '["male"]']),
        "Age": rng.choice([rng.randrange(80), 41.5, "41.5", -3, "1e2"]),
        "SibSp": rng.choice([0, 0, 1, 2**31 - 1, -(2**31)]),
        "Parch": rng.choice([0, 0, "1", 2**31 - 1]),
        "Fare": round(rng.uniform(0, 90), 2),
        "Embarked": rng.choice([port for port in NEW_PORTS if port is not None]),
    }
    invalid_values = [
        None,
        True,
        1.5,
        2**31,
        "",
        " 1",
        "1\n",
        "+1",
        "01",
        "NaN",
        "1e999",
        [1],
        {"a": 1},
    ]
    for name in list(payload):
        if rng.random() < 0.03:
            payload[name] = rng.choice(invalid_values)
        elif rng.random() < 0.01:
            payload[name.lower()] = payload.pop(name)
    if rng.random() < 0.2:
        payload["Other"] = {"Age": "nested", "list": [{}, "}]"]}
    body = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    if rng.random() < 0.15:
        malformed_bodies = [
            None,
            "",
            "null",
            "3",
            "{}",
            f"[{body}]",
            body[:-1],
            body + "x",
            body + body,
        ]
        edge_case_bodies = [
            '{"Sex": 0, ' + body[1:],
            body[:-1] + ', "Age": null}',
            f" \n{body}\t",
        ]
        body = rng.choice(malformed_bodies + edge_case_bodies)
    received_at = _random_timestamp(rng)
    delay = timedelta(hours=rng.choice([0, 0, 0, 1, 30, 100, -3, -5000]))
    return {
        "request_id": request_id,
        "caller_id": rng.choice([1, 1, None, rng.randrange(30)]),
        "sent_at": None if rng.random() < 0.1 else received_at - delay,
        "received_at": received_at,
        "body": body,
    }


def _make_saved_models(rng: random.Random) -> list[dict]:
    """Build models with non-consecutive versions and out-of-order or tied registration times."""
    registrations = [
        (2, 1, "LogisticRegression"),
        (3, 5, "DecisionTree"),
        (5, 2, "RandomForest"),
        (8, 3, "LogisticRegression"),
        (13, 3, "GBT"),
    ]
    return [_make_saved_model(rng, *entry) for entry in registrations]


def _make_saved_model(rng: random.Random, version: int, day: int, family: str) -> dict:
    labels = {
        "pclass_labels": rng.sample(["1", "2", "10", "-3"], 3),
        "sex_labels": ["male", "female", ""] if version != 3 else [],
        "embarked_labels": rng.sample(sorted(set(PORTS)), rng.randint(2, 6)),
    }
    one_hot_size = sum(map(len, labels.values()))
    thresholds = [[0.5, 0.5, 0.0, 1.0, -1.0]] * one_hot_size + [
        [30.0],
        [20.0, 45.0],
        [2.0],
        [0.5],
    ]

    def build_subtree(nodes, depth):
        node_index = len(nodes)
        nodes.append({"leaf_value": rng.randrange(-8 if family == "GBT" else 0, 9) / 8})
        if depth and rng.random() < 0.9:
            feature_index = rng.randrange(len(thresholds))
            right = build_subtree(nodes, depth - 1)
            left = build_subtree(nodes, depth - 1)
            split = {
                "slot": feature_index,
                "threshold": rng.choice(thresholds[feature_index]),
            }
            nodes[node_index] = {**split, "left_node": left, "right_node": right}
        return node_index

    tree_count = {"LogisticRegression": 0, "DecisionTree": 1}.get(family, 4)
    trees = [{"tree_weight": 1 / tree_count, "nodes": []} for _ in range(tree_count)]
    for tree_index, tree in enumerate(trees):
        build_subtree(tree["nodes"], 0 if tree_index == 3 else 4)
    weights = [] if trees else [rng.randrange(-8, 9) / 64 for _ in thresholds]
    return {
        "model_version": version,
        "registered_at": START_TIME + timedelta(days=day),
        "model_family": family,
        "preprocessor": {"age_mean": 30.0, "fare_mean": 33.25, **labels},
        "classifier": {
            "intercept": 0.0 if trees else 0.25,
            "weights": weights,
            "trees": trees,
        },
    }


def _make_run_event(rng: random.Random, event_id: int) -> dict:
    return {
        "event_id": event_id,
        "run_id": rng.randrange(2, 25),
        "parent_run_id": rng.choice([None, None, 1, 2]),
        "run_name": rng.choice([None, None, "", "first", "second"]),
        "run_status": rng.choice(
            ["RUNNING", "FINISHED", "FINISHED", "FAILED", "KILLED"]
        ),
        "event_at": START_TIME + timedelta(seconds=rng.randrange(3)),
    }


def _make_fold_scores(rng: random.Random) -> list[dict]:
    families = [
        "GBT",
        "RandomForest",
        "DecisionTree",
        "LogisticRegression",
        "Bayes",
        "svm",
    ]
    fits = [
        {
            "search_id": search,
            "model_family": family,
            "setting_no": setting,
            "fold_no": fold,
        }
        for search in range(20)
        for family in rng.sample(families, rng.randint(1, 3))
        for setting in range(rng.randint(1, 3))
        for fold in range(rng.choice([4, 5, 5, 5, 5, 6]))
        for _ in range(rng.choice([1, 1, 1, 2]))
    ]
    rng.shuffle(fits)
    return [
        {
            "score_id": score_id,
            **fit,
            "params": rng.choice([None, "{}", '{"a": 1}', '{"a": 2}']),
            "auc": rng.choice(
                [0.7] * 60 + [0.7 + 1e-12, 0.8, 0.1, None, math.nan, math.inf]
            ),
            "logged_at": START_TIME + timedelta(seconds=rng.randrange(2)),
        }
        for score_id, fit in enumerate(fits)
    ]


def _make_order(rng: random.Random, key: int) -> dict:
    return {
        "o_orderkey": key,
        "o_orderstatus": rng.choice(["F", "O", "", None]),
        "o_orderpriority": rng.choice(["HIGH", "LOW", None, None]),
        "o_totalprice": _random_number(rng, 1000),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    """Add random duplicates, plus a hot key: the first row fills about a third of the table."""
    rows_with_duplicates = (
        rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    )
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates
