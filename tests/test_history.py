"""Tests for validating delivered files and merging them into the survey history. All files are synthetic."""

import pytest

from highwater.domain import FACTORS, KEY, TARGET
from highwater.plans import history, preparation
from tests import brute_force, samples
from tests.support import collect_by_key, to_sorted_pandas

HEADER = ",".join([*FACTORS, TARGET])


def line(rating: object, target: object) -> str:
    return ",".join(map(str, [rating, *[5] * 19, target]))


VALID_LINES = [line(1, 0.4), line(2, 0.6), line(3, 0.4), line(99, "NA")]
ACCEPTED_FILE_ROWS = samples.make_file_lines(
    "clean.csv", HEADER, *VALID_LINES, line("x", 1), "1"
)
REJECTED_FILE_ROWS = [
    *samples.make_file_lines(
        "leaky.csv", HEADER, line(1, 0.4), line(2, 0.5), line(3, 0.6)
    ),
    *samples.make_file_lines("worst.csv", "row_sum,y", "1,0.1", "2,0.2"),
]


def test_merges_only_valid_files_and_replaces_rows_on_redelivery(
    spark, tables, workspace
):
    survey_count = len(samples.default_rows()["surveys"])
    first_dir = tables(
        csv_lines=[
            *ACCEPTED_FILE_ROWS,
            *REJECTED_FILE_ROWS,
            *samples.make_file_lines("empty.csv", HEADER),
        ]
    )
    results_by_file = collect_by_key(
        history.merge_deliveries(spark, first_dir, workspace.root), "file_name"
    )
    assert {name: tuple(row)[1:] for name, row in results_by_file.items()} == {
        "clean.csv": ([], True, 6, 2, 4, 3, pytest.approx(1.4 / 3), survey_count + 4),
        "empty.csv": ([], True, 0, 0, 0, 0, None, survey_count + 4),
        "leaky.csv": (["LEAK"], False, 3, 0, 0, 0, None, survey_count + 4),
        "worst.csv": (
            ["MISSING_FACTOR", "FORBIDDEN", "LEAK"],
            False,
            2,
            0,
            0,
            0,
            None,
            survey_count + 4,
        ),
    }

    second_dir = tables(
        csv_lines=[
            *ACCEPTED_FILE_ROWS,
            *samples.make_file_lines("leaky.csv", HEADER, line(1, 0.5)),
        ]
    )
    assert (
        history.merge_deliveries(spark, second_dir, workspace.root).first().history_rows
        == survey_count + 5
    )
    assert list(
        to_sorted_pandas(workspace.read(history.REJECTED_FILES_PATH)).file_name
    ) == ["worst.csv"]
    assert list(
        to_sorted_pandas(workspace.read(history.BAD_LINES_PATH), "line_no").status
    ) == ["NOT_NUMERIC", "MALFORMED"]
    split_rows = collect_by_key(
        preparation.prepare_splits(spark, history.history_dir(workspace)), KEY
    )
    assert len(split_rows) == len(brute_force.read_labelled_surveys(first_dir)) + 4
