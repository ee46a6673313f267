"""DuckDB expressions shared by the statements that state what jobs return.

They mirror the column expressions of ``streamtally.functions``: UTF-8
decoding with one U+FFFD per maximal ill-formed subsequence, the space
tokenizer, 8-byte longs and value rendering.
"""

# Hex-pair classes of UTF-8 bytes: any byte and a continuation byte 80-BF.
_X = "[0-9A-F]"
_C = "[89AB][0-9A-F]"

# Well-formed UTF-8 sequences (Unicode Table 3-7), over the hex digits of the bytes.
UTF8_WELL_FORMED = (
    f"(?:[0-7]{_X}|(?:C[2-9A-F]|D{_X}){_C}|E0[AB]{_X}{_C}|E[1-9A-CEF]{_C}{_C}|ED[89]{_X}{_C}"
    f"|F0(?:9{_X}|[AB]{_X}){_C}{_C}|F[1-3]{_C}{_C}{_C}|F48{_X}{_C}{_C})")

# Maximal subparts: truncated prefixes of a well-formed sequence, longest first.
UTF8_TRUNCATED = (
    f"F0(?:9{_X}|[AB]{_X}){_C}|F[1-3]{_C}{_C}|F48{_X}{_C}|E0[AB]{_X}|E[1-9A-CEF]{_C}|ED[89]{_X}"
    f"|F0(?:9{_X}|[AB]{_X})|F[1-3]{_C}|F48{_X}|C[2-9A-F]|D{_X}|E{_X}|F[0-4]")

UTF8_PIECES = f"{UTF8_WELL_FORMED}+|{UTF8_TRUNCATED}|.."


def decode(b: str) -> str:
    """Bytes as text, each maximal ill-formed subsequence as U+FFFD."""
    return (f"coalesce(try(decode({b})), array_to_string(list_transform(regexp_extract_all(hex({b}), "
            f"'{UTF8_PIECES}'), lambda x: CASE WHEN regexp_full_match(x, '{UTF8_WELL_FORMED}+') "
            f"THEN decode(unhex(x)) ELSE '�' END), ''))")


def tokens(t: str) -> str:
    """The space tokenizer: '' gives one empty token, trailing spaces are dropped."""
    return (f"(CASE WHEN {t} IS NULL THEN []::VARCHAR[] WHEN {t} = '' THEN [''] "
            f"WHEN rtrim({t}, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({t}, ' '), ' ') END)")


def as_long(v: str) -> str:
    """8 big-endian bytes as a signed long."""
    return (f"((('0x' || hex({v}))::UBIGINT::HUGEINT "
            f"- CASE WHEN hex({v}) >= '8' THEN 18446744073709551616 ELSE 0 END)::BIGINT)")


def long_bytes(n: str) -> str:
    return f"unhex(lpad(hex(({n})::BIGINT), 16, '0'))"


def render(v: str) -> str:
    """A long for 8 bytes, else '[' signed bytes joined by ',<tab>' ']'."""
    return (f"(CASE WHEN octet_length({v}) = 8 THEN {as_long(v)}::VARCHAR "
            f"ELSE '[' || coalesce(array_to_string([((('0x' || h)::INT + 128) % 256 - 128) "
            f"FOR h IN regexp_extract_all(hex({v}), '..')], ',' || chr(9)), '') || ']' END)")


def epoch_ms(ts: str) -> str:
    """Epoch milliseconds, truncated (DuckDB's epoch_ms would round)."""
    return f"(epoch_us({ts}) // 1000)"


def batch(ts: str) -> str:
    return f"({epoch_ms(ts)} // 2000)"


def declared_records(topic: str | None = None) -> str:
    """Records of declared topics and partitions, one per (topic, partition, offset)."""
    only = f" AND m.topic = '{topic}'" if topic is not None else ""
    return ("SELECT DISTINCT m.topic, m.\"partition\", m.\"offset\", m.ts, m.key, m.value "
            "FROM messages m JOIN topics c ON m.topic = c.topic "
            f"WHERE m.\"partition\" >= 0 AND m.\"partition\" < c.partitions{only}")


def newest(source: str, key: str = "row_key, family, qualifier") -> str:
    """Each key's cell with the highest version, then the greatest value."""
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY version DESC, value DESC) AS _rn FROM ({source})) WHERE _rn = 1")


FLATTEN_SNAPSHOTS = (
    "SELECT row_key, family, qualifier, v.version AS version, v.value AS value FROM ("
    "SELECT row_key, family, c.qualifier AS qualifier, unnest(c.versions) AS v FROM ("
    "SELECT row_key, f.family AS family, unnest(f.columns) AS c FROM ("
    "SELECT row_key, unnest(families) AS f FROM row_snapshots)))")

REPORT_HEADER = "'statistics message:' || chr(10)"
