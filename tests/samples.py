"""Small input tables for tests. All data is synthetic, including the deliberately malformed text."""

from __future__ import annotations

import hashlib
import json
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from highwater.domain import FACTORS, FEATURES, INDICES, TARGET
from highwater.sources.tables import SCHEMAS
from tests.support import INF, NAN, profile

START_TIME = datetime(2024, 3, 1)
EDGE_CASE_RATINGS = (None, NAN, INF, -INF, -1.0, 99.0, 0.0, 15.0, 7.25)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def write_tables(folder: Path, **rows: list[dict]) -> str:
    for name, table_rows in (default_rows() | rows).items():
        write_table(folder / f"{name}.parquet", name, table_rows)
    return str(folder)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    ]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(fields)), path)


@cache
def default_rows() -> dict[str, list[dict]]:
    rng = np.random.default_rng(7)
    districts = _make_districts(rng)
    return {
        "surveys": _make_surveys(rng),
        "live_inputs": _make_live_inputs(rng),
        "outcomes": _make_outcomes(rng),
        "districts": districts,
        "scenarios": _make_scenarios(rng, districts),
        "interventions": _make_interventions(),
        "model_registry": _make_model_registry(),
        "model_terms": _make_model_terms(rng),
        "csv_lines": _make_csv_lines(rng),
        "api_calls": _make_api_calls(),
        "service_log": _make_service_log(rng),
        "artifacts": _make_artifacts(),
    }


def make_sparse_rows() -> dict[str, list[dict]]:
    """Build minimal tables: 12 surveys in two risk levels, one all-null and one constant factor, and no API traffic."""
    overrides = {"siltation": None, "watersheds": 3.0}
    surveys = [
        row | overrides | {TARGET: (0.4, 0.6, 0.6)[i % 3]}
        for i, row in enumerate(default_rows()["surveys"][:12])
    ]
    empty_tables = (
        "outcomes",
        "scenarios",
        "csv_lines",
        "api_calls",
        "service_log",
        "artifacts",
    )
    return {
        "surveys": surveys,
        "live_inputs": [make_request(1, siltation=INF, landslides=None)],
    } | dict.fromkeys(empty_tables, [])


def make_request(
    request_id: int,
    hours: float = 0,
    district_id: int | None = 1,
    **ratings: float | None,
) -> dict:
    timestamps = dict.fromkeys(
        ["observed_at", "received_at"], START_TIME + timedelta(hours=hours)
    )
    return {
        "request_id": request_id,
        "district_id": district_id,
        **timestamps,
        **profile(**ratings),
    }


def make_outcome(request_id: int, hours: float, value: float | None) -> dict:
    return {
        "request_id": request_id,
        "reported_at": START_TIME + timedelta(hours=hours),
        TARGET: value,
    }


def make_file_lines(file_name: str, *lines: str) -> list[dict]:
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]


def make_calls(endpoint: str, bodies: list[str | None], first: int = 0) -> list[dict]:
    numbered = enumerate(bodies, first)
    return [
        {
            "call_id": call_id,
            "called_at": START_TIME,
            "endpoint": endpoint,
            "body": body,
        }
        for call_id, body in numbered
    ]


def _make_profiles(rng: np.random.Generator, count: int) -> list[dict]:
    """Generate profiles with ratings near 5. Every seventh has an edge-case value, and the last is all null."""
    rows = [
        dict(zip(FACTORS, ratings))
        for ratings in rng.poisson(5, (count - 1, len(FACTORS))).astype(float).tolist()
    ]
    for i, row in enumerate(rows[3::7]):
        row[rng.choice(FACTORS)] = EDGE_CASE_RATINGS[i % len(EDGE_CASE_RATINGS)]
    return [*rows, profile(None)]


def _assign_district_id(row_index: int) -> int | None:
    """Return a skewed district ID: a third of rows share one district, and some get a null or unknown ID."""
    return (1, 2, 3, 1, 2, 4, 1, None, 999)[row_index % 9]


def _make_surveys(rng: np.random.Generator) -> list[dict]:
    rows = _make_profiles(rng, 700)
    for row in rows:
        ratings = np.clip(
            np.nan_to_num(np.array(list(row.values()), float), nan=5), 0, 15
        )
        row[TARGET] = round(ratings.sum() / 200, 3)
    for row, missing_value in zip(rows[10::50], (None, NAN, INF)):
        row[TARGET] = missing_value
    rows += [rows[0]] * 100
    return [
        {"survey_id": 3 * i - 20, "district_id": _assign_district_id(i), **row}
        for i, row in enumerate(rows)
    ]


def _make_live_inputs(rng: np.random.Generator) -> list[dict]:
    rows = [
        make_request(i, int(rng.integers(240)), _assign_district_id(i), **row)
        for i, row in enumerate(_make_profiles(rng, 300))
    ]
    for row in rows[::2]:
        row["monsoon_intensity"] = round(rng.uniform(7, 12), 2)
    for row in rows[::11]:
        row["observed_at"] = None
    return rows + [rows[5]] * 150 + rows[:40]


def _make_outcomes(rng: np.random.Generator) -> list[dict]:
    values = [0.4, 0.475, 0.5, 0.52, 0.6, None, NAN]
    return [
        make_outcome(int(rng.integers(320)), int(rng.integers(3)), rng.choice(values))
        for _ in range(400)
    ]


def _make_districts(rng: np.random.Generator) -> list[dict]:
    plans = [
        None,
        [],
        ["Dredge", "Dredge", "Build"],
        ["Build", None, "dredge", "Plant "],
        ["Plant", "Build"] * 60,
    ]
    economic_params = [
        {},
        {
            "population": 900,
            "property_value": 100.0,
            "horizon_years": 3,
            "discount_rate": 0.0,
        },
        {"flood_frequency": 0.0, "high_override": NAN},
        {
            "system_cost": 0.0,
            "high_override": 0.9,
            "vulnerability": NAN,
            "mitigation": 0.1,
        },
    ]
    return [
        {
            "district_id": i,
            "district_name": f" Überfeld {i % 4}",
            "planned": plans[i % 5],
        }
        | economic_params[i % 4]
        | row
        for i, row in enumerate(_make_profiles(rng, 40), 1)
    ]


def _make_scenarios(rng: np.random.Generator, districts: list[dict]) -> list[dict]:
    titles = [
        None,
        "",
        " padded ",
        'a,"b" \\ c',
        "two\nlines\r\nand more",
        "Überflutung",
        "NA",
        "x" * 10_000,
    ]
    rows = []
    for i, sampled in enumerate(_make_profiles(rng, 60)):
        baseline = {
            factor: districts[(_assign_district_id(i) or 1) % 40 - 1][factor]
            for factor in FACTORS
        }
        dredged = baseline | {"siltation": baseline["siltation"] - 2.5}
        ratings = (sampled, baseline, dredged, sampled)[i % 4]
        rows.append(
            {
                "scenario_id": i,
                "district_id": _assign_district_id(i),
                "title": titles[i % len(titles)],
                **ratings,
            }
        )
    return rows


def _make_interventions() -> list[dict]:
    deltas = [
        ("Dredge", "siltation", -3.0),
        ("Build", "urbanization", 9.0),
        ("Build", "siltation", 4.0),
        ("Plant", "urbanization", -4.0),
        ("Plant", "eco_damage", -2.0),
    ]
    return [dict(zip(["intervention", "feature", "delta"], row)) for row in deltas]


def _make_model_registry() -> list[dict]:
    """Build a registry whose current model is 1.10: it ties with 1.1 on training time and sorts after it."""
    common_fields = {
        "model_name": "logistic",
        "training_samples": 100,
        "bias_low": 0.0,
        "bias_medium": 0.0,
        "bias_high": 0.0,
    }
    age_days = {"1.9": 2, "1.1": 1, "1.10": 1}
    return [
        {
            "model_version": version,
            "trained_at": START_TIME - timedelta(days),
            **common_fields,
        }
        for version, days in age_days.items()
    ]


def _make_model_terms(rng: np.random.Generator) -> list[dict]:
    """Build the terms of each model. Model 1.9 has only zero weights, so all its predictions are ties."""
    features_by_version = {
        "1.9": (),
        "1.1": FACTORS[::2],
        "1.10": (*INDICES, "eco_damage", "infra_gap", "watersheds"),
    }
    rows = []
    for version, features in features_by_version.items():
        for feature in FEATURES:
            weight = rng.uniform(0.3, 0.9) if feature in features else 0.0
            caps = (
                {"cap_low": 1.0, "cap_high": 11.0}
                if feature in FACTORS and feature != "watersheds"
                else {}
            )
            centre, spread = {"eco_damage": (25.0, 16.0), "infra_gap": (1.3, 4.0)}.get(
                feature, (5.0, 1.5)
            )
            weights = {
                "weight_low": -weight,
                "weight_medium": weight / 10,
                "weight_high": weight,
            }
            scaling = {"centre": centre, "spread": spread}
            rows.append(
                {"model_version": version, "feature": feature}
                | scaling
                | caps
                | weights
            )
    return rows


def _make_csv_lines(rng: np.random.Generator) -> list[dict]:
    header = ",".join([*reversed(FACTORS), "row_sum", TARGET])
    clean_lines = [
        ",".join(map(str, [*row, sum(row), sum(row) / 200]))
        for row in rng.poisson(6, (60, 20)).tolist()
    ]
    dirty_lines = [
        '"1","a, ""b""",0.5\r',
        " 2 ,x,NA",
        "inf,,1e-1",
        "",
        "high,x,0.5",
        '3,"open,0.5',
        "4,x",
        "5,x,0.5,extra",
    ]
    return [
        *make_file_lines("full.csv", header, *clean_lines, header, clean_lines[0]),
        *make_file_lines(
            "untidy.csv", '\ufeff siltation ,"remark",risk\r', *dirty_lines
        ),
        *make_file_lines("bare.csv", "SILTATION,y"),
    ]


def _make_api_calls() -> list[dict]:
    valid = profile(siltation=9)
    edge_cases = [
        profile(siltation="5"),
        profile(siltation=None),
        profile(landslides=15.5),
    ]
    single_bodies = [
        json.dumps(body)
        for body in [valid, *edge_cases, valid | {"note": 1}, {"siltation": 1}, [valid]]
    ]
    batch_items = [
        [valid, profile(2.0)],
        [],
        [valid] * 100,
        [valid] * 101,
        [valid, *edge_cases],
        [7],
        "none",
    ]
    batch_bodies = [json.dumps({"predictions": items}) for items in batch_items]
    malformed = [None, single_bodies[0][:-9], str(valid)]
    return 2 * [
        *make_calls("/predict", single_bodies + malformed),
        *make_calls("/predict/batch", batch_bodies + malformed, first=100),
    ]


def _make_service_log(rng: np.random.Generator) -> list[dict]:
    records = [
        {
            "timestamp": f"{START_TIME + timedelta(minutes=int(rng.integers(2880))):%Y-%m-%dT%H:%M:%S}.25Z",
            "predicted_class": rng.choice(["Low", "High", "UNCERTAIN"]),
            "input_hash": f"{rng.integers(120):016x}",
            "confidence": round(rng.uniform(40, 100), 2),
            "latency_ms": round(rng.lognormal(3, 1), 1),
        }
        for _ in range(300)
    ]
    invalid_fields = [
        {"timestamp": "yesterday"},
        {"latency_ms": "12"},
        {"predicted_class": 3},
        {"input_hash": None},
    ]
    lines = [
        *map(json.dumps, records + [records[0] | field for field in invalid_fields]),
        "plain text",
        '{"timestamp": "20',
        "[]",
    ]
    rows = [
        {"log_file": f"node{i % 2}.log", "line_no": i // 2, "line": line}
        for i, line in enumerate(lines)
    ]
    return rows + rows[-20:]


def _make_artifacts() -> list[dict]:
    digest = hashlib.sha256(b"model").hexdigest()
    checksums = {
        "a.bin": digest,
        "b.bin": digest,
        "c.bin": digest.upper(),
        "d.bin": "",
        "lost.bin": digest,
    }
    files = {
        "a.bin": b"model",
        "b.bin": b"mode1",
        "c.bin": b"model",
        "d.bin": b"",
        "ü nlisted.bin": b"\xff",
    }
    folders = {
        "listed": files | {"checksums.json": json.dumps(checksums).encode()},
        "cut off": {
            "a.bin": b"model",
            "checksums.json": json.dumps(checksums).encode()[:50],
        },
        "bare": {"a.bin": b"model"},
    }
    return [
        {"folder": folder, "file_name": name, "content": content}
        for folder, folder_files in folders.items()
        for name, content in folder_files.items()
    ]
