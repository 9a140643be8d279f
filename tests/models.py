"""Pure-Python reference implementations of decoding and merging, used to verify Spark results."""

import json
import re
from collections import Counter
from datetime import UTC, datetime

from tests.builders import Profile

NULL_PROFILE = Profile(None, None, None, None, None)

_MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)


def parse_json_object(value: bytes | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            (value or b"").decode(errors="replace"), parse_constant=reject_constant
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def decode(value: bytes | None) -> Profile:
    fields = parse_json_object(value) or {}
    age = fields.get("age")
    return Profile(
        *(_to_text(fields.get(name)) for name in ("id", "name", "email")),
        _parse_timestamp(fields.get("signup_ts")),
        age if type(age) is int and -(2**31) <= age < 2**31 else None,
    )


def version_of(profile: Profile) -> datetime:
    return profile.signup_ts or _MIN_TIMESTAMP


def get_latest_records(batch: list[Profile]) -> dict[str | None, Profile]:
    """Return the latest record for each key, breaking ties by first occurrence."""
    keys = {record.id for record in batch}
    return {key: max((r for r in batch if r.id == key), key=version_of) for key in keys}


def get_upserts(
    target_rows: list[Profile], batch: list[Profile]
) -> list[tuple[Profile, Profile | None]]:
    """Return a (new, old) pair for each row a merge writes, where old is None for inserts."""
    upserts = []
    for key, latest in get_latest_records(batch).items():
        matches = [row for row in target_rows if key is not None and row.id == key]
        comparable_rows = [row for row in matches if row.signup_ts and latest.signup_ts]
        upserts += [
            (latest, row) for row in comparable_rows if latest.signup_ts > row.signup_ts
        ]
        if not matches:
            upserts.append((latest, None))
    return upserts


def merge(target_rows: list[Profile], *batches: list[Profile]) -> list[Profile]:
    rows = list(target_rows)
    for batch in batches:
        for new, old in get_upserts(rows, batch):
            if old is not None:
                rows.remove(old)
            rows.append(new)
    return rows


def is_tightly_packed(files: list[tuple[int, int]], limit: int) -> bool:
    """Return whether the (size, group) pairs form a tight bin packing.

    Groups must be numbered consecutively from 1, each must fit within the size limit,
    and any two combined must exceed it.
    """
    group_sizes = Counter()
    for size, group in files:
        group_sizes[group] += size
    return (
        sorted(group_sizes) == list(range(1, len(group_sizes) + 1))
        and max(group_sizes.values()) <= limit
        and (len(group_sizes) == 1 or sum(sorted(group_sizes.values())[:2]) > limit)
    )


def _to_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def _parse_timestamp(value) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{1,3}Z"
    if not (isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII)):
        return None
    try:
        return datetime.strptime(value, "%Y-%m-%dT%H:%M:%S.%f%z")
    except ValueError:
        return None
