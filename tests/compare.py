"""Order-insensitive table comparison with floating-point tolerance."""

import numpy as np
import pyarrow as pa


def differences(actual: pa.Table, expected: pa.Table) -> list[str]:
    """Describe the mismatches between two tables, ignoring row order. Empty if they match."""
    if actual.column_names != expected.column_names:
        return [f"columns {actual.column_names} instead of {expected.column_names}"]
    if actual.num_rows != expected.num_rows:
        return [f"{actual.num_rows} rows instead of {expected.num_rows}"]

    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    messages = []
    for name in actual.column_names:
        mismatches = np.flatnonzero(~_elementwise_equal(actual[name], expected[name]))
        if len(mismatches):
            row = actual.slice(mismatches[0], 1).to_pylist()[0]
            messages.append(
                f"{name} in {len(mismatches)} rows: {expected[name][mismatches[0]]} due in {row}"
            )
    return messages


def _elementwise_equal(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray
) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_close = np.isclose(
            actual, expected.cast(actual.type), 1e-8, 1e-10, equal_nan=True
        )
        return is_close & (actual.is_null().to_numpy() == expected.is_null().to_numpy())
    if actual.equals(expected):
        return np.ones(len(actual), bool)
    pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
    return np.array([left == right for left, right in pairs], bool)
