"""Tests for request scoring, raw payload validation and prediction logging."""

import hashlib
import json

from highwater.domain import FACTORS
from highwater.plans import serving
from tests import brute_force, samples
from tests.support import NAN, collect_by_key, to_sorted_pandas, profile

VALID_BODY = json.dumps(profile())

# Synthetic request bodies, most deliberately invalid, mapped to the expected status and offending field.
VALIDATION_CASES = {
    f" \n{VALID_BODY} ": ("OK", None),
    VALID_BODY[:-1] + ', "siltation": 16}': ("OUT_OF_RANGE", "siltation"),
    '{"siltation": "bad", ' + VALID_BODY[1:]: ("OK", None),
    VALID_BODY.replace("siltation", "\\u0073iltation"): ("OK", None),
    VALID_BODY.replace("5.0", "1e1", 1): ("OK", None),
    VALID_BODY.replace("5.0", "1e999", 1): ("OUT_OF_RANGE", FACTORS[0]),
    VALID_BODY.replace("5.0", "true", 1): ("NOT_NUMERIC", FACTORS[0]),
    VALID_BODY.replace("5.0", "[5]", 1): ("NOT_NUMERIC", FACTORS[0]),
    VALID_BODY.replace("siltation", "Siltation"): ("MISSING_FIELD", "siltation"),
    VALID_BODY[:-1] + ', "z": 1, "a\\"b": null}': ("UNKNOWN_FIELD", 'a"b'),
    VALID_BODY.replace("5.0", "NaN", 1): ("MALFORMED", None),
    VALID_BODY.replace("5.0", "05", 1): ("MALFORMED", None),
    VALID_BODY[:-1] + ",}": ("MALFORMED", None),
    VALID_BODY + " trailing": ("MALFORMED", None),
    VALID_BODY + ',{"end":0}]': ("MALFORMED", None),
    "": ("MALFORMED", None),
    "null": ("MALFORMED", None),
    "{}": ("MISSING_FIELD", FACTORS[0]),
}


def test_reruns_do_not_duplicate_requests(spark, awkward, workspace):
    for _ in range(2):
        serving.score_requests(spark, awkward, workspace.root)
        serving.write_prediction_log(spark, awkward, workspace.root)
    requests = brute_force.read(awkward, "live_inputs")
    valid_ids = set(brute_force.filter_in_range(requests).index)
    for path in (serving.PREDICTIONS_PATH, serving.PREDICTION_LOG_PATH):
        assert collect_by_key(workspace.read(path), "request_id").keys() == valid_ids
    rejected_by_id = collect_by_key(
        workspace.read(serving.REJECTED_REQUESTS_PATH), "request_id"
    )
    assert rejected_by_id.keys() == set(requests.index) - valid_ids
    assert all(
        row.bad_value == requests[row.bad_factor][request_id]
        for request_id, row in rejected_by_id.items()
    )


def test_prediction_log_stores_canonical_json_hash_instead_of_ratings(
    spark, tables, workspace
):
    ratings_by_json = {
        "{}": {"siltation": NAN},
        '{"climate_change": 5.0, "siltation": 7.25}': {
            "siltation": 7.25,
            "climate_change": 5.0,
        },
        '{"landslides": 0.0000125, "siltation": 0.30000000000000004}': {
            "siltation": 0.1 + 0.2,
            "landslides": 1.25e-5,
        },
    }
    requests = [
        samples.make_request(i, default=None, **ratings)
        for i, ratings in enumerate(ratings_by_json.values())
    ]
    result = to_sorted_pandas(
        serving.write_prediction_log(
            spark, tables(live_inputs=requests), workspace.root
        ),
        "request_id",
    )
    assert list(result.input_hash) == [
        hashlib.sha256(canonical_json.encode()).hexdigest()[:16]
        for canonical_json in ratings_by_json
    ]
    assert set(workspace.read(serving.PREDICTION_LOG_PATH).columns) == {
        "timestamp",
        *result.columns,
    }
