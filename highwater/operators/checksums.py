"""Read, verify and update SHA-256 manifests of stored files.

Input rows have the columns `folder`, `file_name` and `content`. Content is read once to build an
inventory, which all other operations use, so only file names and hashes are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from highwater.functions import strict_json
from highwater.functions.sql import aggregate, alias_exprs, case_when, text
from highwater.operators.joins import salted_join
from highwater.runtime import durable

MANIFEST_FILE = "checksums.json"

_FILE_KEYS = ["folder", "file_name"]


def build_inventory(files_df: DataFrame) -> DataFrame:
    """Compute the `actual` hash and size of every file, keeping the text of manifest files in `manifest`."""
    metadata_exprs = {
        "actual": "sha2(content, 256)",
        "size_bytes": "bigint(length(content))",
        "manifest": f"IF(file_name = {text(MANIFEST_FILE)}, try_validate_utf8(string(content)), NULL)",
    }
    return durable(files_df.selectExpr(*_FILE_KEYS, *alias_exprs(metadata_exprs)))


def manifest_entries(inventory_df: DataFrame) -> DataFrame:
    """Return the `expected` hash of every file listed in a manifest, keeping the last of any duplicate entries."""
    members_df = _parse_manifests(inventory_df).selectExpr(
        "folder", "posexplode(arrays_zip(json_names, json_values)) AS (place, member)"
    )
    name_expr = strict_json.as_string("member.json_names")
    hash_expr = strict_json.as_string("member.json_values")
    entries_df = members_df.selectExpr(
        "folder", "place", f"{name_expr} AS file_name", f"{hash_expr} AS expected"
    )
    return aggregate(entries_df, _FILE_KEYS, {"expected": "min_by(expected, place)"})


def verify_checksums(inventory_df: DataFrame) -> DataFrame:
    """Return the verification `status` of every file that exists or is listed in its folder's manifest."""
    expected_df = manifest_entries(inventory_df).filter(
        f"file_name != {text(MANIFEST_FILE)}"
    )
    manifest_folders_df = _parse_manifests(inventory_df).selectExpr(
        "folder", "true AS has_manifest"
    )
    actual_df = salted_join(
        _hashed_files(inventory_df),
        manifest_folders_df,
        "folder",
        salt="file_name",
        how="left",
    )
    error_cases = [
        ("actual IS NULL", "'FILE_MISSING'"),
        ("has_manifest IS NULL", "'MANIFEST_MISSING'"),
        ("coalesce(expected, '') = ''", "'UNREGISTERED'"),
        ("expected != actual", "'MISMATCH'"),
    ]
    status_expr = case_when(error_cases, "'OK'")
    return actual_df.join(expected_df, _FILE_KEYS, "full").selectExpr(
        *_FILE_KEYS, "expected", "actual", "size_bytes", f"{status_expr} AS status"
    )


def upsert_checksums(inventory_df: DataFrame) -> DataFrame:
    """Upsert each file's current hash into the manifest entries and return all entries with their `change` type."""
    change_cases = [
        ("actual IS NULL", "'KEPT'"),
        ("expected IS NULL", "'ADDED'"),
        ("expected != actual", "'UPDATED'"),
    ]
    change_expr = case_when(change_cases, "'UNCHANGED'")
    merged_df = _hashed_files(inventory_df).join(
        manifest_entries(inventory_df), _FILE_KEYS, "full"
    )
    return merged_df.selectExpr(
        *_FILE_KEYS, "coalesce(actual, expected) AS sha256", f"{change_expr} AS change"
    )


def manifest_lines(entries_df: DataFrame) -> DataFrame:
    """Render each folder's entries as lines that form a JSON object and a blank line when sorted by `part` and `file_name`."""
    first_files_df = aggregate(entries_df, ["folder"], {"first": "min(file_name)"})
    members_df = salted_join(
        entries_df, first_files_df, "folder", salt="file_name"
    ).selectExpr("*", "to_json(map(file_name, sha256)) AS alone")
    line_expr = (
        "concat(IF(file_name = first, ' ', ','), substr(alone, 2, length(alone) - 2))"
    )
    braces_df = first_files_df.selectExpr(
        "folder", r"stack(2, 0, '{', 2, '}\n') AS (part, line)"
    )
    return members_df.selectExpr(
        *_FILE_KEYS, "1 AS part", f"{line_expr} AS line"
    ).unionByName(braces_df, allowMissingColumns=True)


def exclude_manifests(inventory_df: DataFrame) -> DataFrame:
    return inventory_df.filter(f"file_name != {text(MANIFEST_FILE)}")


def replace_manifests(inventory_df: DataFrame, manifests_df: DataFrame) -> DataFrame:
    """Return the inventory with the `manifest` replaced for every folder in `manifests_df`."""
    unchanged_df = inventory_df.filter(f"file_name = {text(MANIFEST_FILE)}").join(
        manifests_df, "folder", "anti"
    )
    replacements_df = manifests_df.selectExpr(
        "folder", f"{text(MANIFEST_FILE)} AS file_name", "manifest"
    )
    return (
        exclude_manifests(inventory_df)
        .unionByName(unchanged_df)
        .unionByName(replacements_df, allowMissingColumns=True)
    )


def _hashed_files(inventory_df: DataFrame) -> DataFrame:
    return exclude_manifests(inventory_df).drop("manifest")


def _parse_manifests(inventory_df: DataFrame) -> DataFrame:
    """Parse manifest files into JSON members, keeping only UTF-8 JSON objects whose values are all strings."""
    manifests_df = inventory_df.filter("manifest IS NOT NULL").select(
        "folder", "manifest"
    )
    parsed_df = strict_json.with_json_members(
        manifests_df, strict_json.mark_strings("manifest")
    )
    is_effective_entry = "array_position(json_names, json_names[place]) = place + 1"
    non_string_values = f"filter(json_values, (value, place) -> {strict_json.as_string('value')} IS NULL AND {is_effective_entry})"
    return parsed_df.filter(
        f"json_names IS NOT NULL AND size({non_string_values}) = 0"
    ).drop("manifest")
