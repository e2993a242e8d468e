"""SQL expressions that derive deterministic pseudo-random numbers from row values.

Taking the MD5 of decimal strings gives the same result in any engine and under any partitioning.
"""


def md5_sql(*parts: str | int) -> str:
    """Return SQL for the hex MD5 of the colon-joined parts. Null parts are skipped along with their separator."""
    return f"md5(concat_ws(':', {', '.join(f'string({part})' for part in parts)}))"


def hex_digits_sql(digest: str, start: int, length: int) -> str:
    """Return SQL that parses up to 15 hex digits as a bigint, beginning at the 1-based position ``start``."""
    return f"bigint(conv(substr({digest}, {start}, {length}), 16, 10))"


def in_hash_eighth_sql(*parts: str) -> str:
    """Return a SQL predicate that samples about 1/8 of all values: those whose MD5 starts with 0 or 1."""
    return f"({md5_sql(*parts)} < '2')"


def noise_sql(*parts: str | int) -> str:
    """Return SQL for a uniform double between -1 and 1, for initial values that need not match across engines."""
    return f"(xxhash64({', '.join(map(str, parts))}) / {float(1 << 63)!r}D)"
