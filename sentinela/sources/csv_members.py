"""Parsing one landed CSV member (runs inside executor tasks).

A member is one CSV file stored as a binary cell of the archive table. A
quoted CSV cannot be split safely at arbitrary byte offsets, so each member
is parsed whole, by the standard library's ``csv`` module, inside a
``mapInPandas`` task; Spark spreads the members over the cluster. Output is
yielded in bounded chunks so a long member never builds one huge frame.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator, Sequence

import pandas as pd

SEPARATORS = (";", ",", "\t")
NULL_TOKENS = ("", "N/A")
CHUNK_ROWS = 4096

# Row kinds in the parser output.
RECORD = "record"
OVERLONG = "overlong"
MEMBER = "member"
CHUNK = "chunk"

# Member outcomes.
PARSED = "parsed"
EMPTY = "empty"
UNREADABLE = "unreadable"


def decode(content: bytes) -> tuple[str, str]:
    """UTF-8 when the whole member is valid UTF-8, else ISO-8859-1 (which
    accepts any byte sequence)."""
    try:
        return content.decode("utf-8"), "UTF-8"
    except UnicodeDecodeError:
        return content.decode("iso-8859-1"), "ISO-8859-1"


# Polygons and free text exceed the csv module's limit of 131,072 characters a
# cell. The limit belongs to the process, so each parse sets it in its worker.
CELL_LIMIT = 2**31 - 1


def reader(text: str, sep: str) -> Iterator[list[str]]:
    csv.field_size_limit(CELL_LIMIT)
    return csv.reader(io.StringIO(text, newline=""), delimiter=sep, quotechar='"', doublequote=True, strict=False)


def detect_separator(text: str, min_fields: int = 5) -> str | None:
    """The first separator that splits the header into more than
    ``min_fields`` fields, or None."""
    for sep in SEPARATORS:
        header = next(reader(text, sep), [])
        if len(header) > min_fields:
            return sep
    return None


def member_records(text: str, sep: str) -> tuple[list[str], Iterator[tuple[int, list[str]]]]:
    """The header and an iterator of (record_no, fields); record_no counts
    data records from 1 and blank lines are not records."""
    rows = reader(text, sep)
    header = next(rows, [])

    def numbered() -> Iterator[tuple[int, list[str]]]:
        n = 0
        for fields in rows:
            if not fields:
                continue
            n += 1
            yield n, fields

    return header, numbered()


def _member_row(meta: dict, status: str, **extra) -> dict:
    row = dict(meta, kind=MEMBER, member_status=status)
    row.update(extra)
    return row


def _slots(header: Sequence[str], columns: Sequence[str]) -> dict[str, int]:
    """Header position of each wanted column (first occurrence wins)."""
    slots: dict[str, int] = {}
    for pos, name in enumerate(header):
        if name in columns and name not in slots:
            slots[name] = pos
    return slots


def _record_rows(meta: dict, records, width: int, slots: dict[str, int], kept: int = 0):
    """Wide ``record`` rows and ``overlong`` rows for numbered records;
    ``kept`` is the number of records kept before these."""
    for record_no, fields in records:
        if len(fields) > width:
            yield dict(meta, kind=OVERLONG, record_no=record_no, fields=list(fields))
        else:
            kept += 1
            row = dict(meta, kind=RECORD, record_no=record_no, kept_no=kept)
            for name, pos in slots.items():
                v = fields[pos] if pos < len(fields) else None
                row[name] = None if v in NULL_TOKENS else v
            yield row


def split_member(content: bytes, encoding: str, sep: str, split_bytes: int):
    """Cut a member into record-aligned pieces of about ``split_bytes``.

    One pass of the C tokenizer finds where each record ends (in lines, so
    in bytes); nothing else is built. Returns the header, the pieces as
    (first byte, end byte, first record number, records kept before it),
    and the member's kept and overlong record counts.
    """
    csv.field_size_limit(CELL_LIMIT)
    lines = content.splitlines(keepends=True)
    ends = [0]
    for line in lines:
        ends.append(ends[-1] + len(line))
    rows = csv.reader((line.decode(encoding) for line in lines), delimiter=sep, quotechar='"', doublequote=True, strict=False)
    header = next(rows, [])
    width = len(header)
    pieces = []
    start_line, first_record, kept_before = rows.line_num, 1, 0
    record_no = kept = overlong = 0
    for fields in rows:
        if not fields:
            continue
        record_no += 1
        if len(fields) > width:
            overlong += 1
        else:
            kept += 1
        line_end = rows.line_num
        if ends[line_end] - ends[start_line] >= split_bytes:
            pieces.append((ends[start_line], ends[line_end], first_record, kept_before))
            start_line, first_record, kept_before = line_end, record_no + 1, kept
    if ends[-1] > ends[start_line]:
        pieces.append((ends[start_line], ends[-1], first_record, kept_before))
    return header, pieces, kept, overlong


def parse_wide(
    batches: Iterator[pd.DataFrame],
    columns: Sequence[str],
    detect: bool = True,
    headers_only: bool = False,
    split_bytes: int | None = None,
) -> Iterator[pd.DataFrame]:
    """Parse members into wide records over a fixed column list.

    Header names are matched exactly to ``columns`` (first occurrence wins),
    absent columns are null, '' and 'N/A' cells are null and other text is
    kept untrimmed. Short records are padded; records longer than the header
    come out as ``overlong`` rows with their raw fields, for quarantine.
    Every member also yields one ``member`` row with its outcome, encoding,
    separator, header and counts. With ``headers_only`` only those member
    rows are produced and no record is read past the header.

    A member larger than ``split_bytes`` is not parsed here: it yields
    ``chunk`` rows, record-aligned pieces of its bytes with their first
    record numbers, for ``parse_chunks`` to parse in parallel.
    """
    out: list[dict] = []
    for batch in batches:
        for m in batch.itertuples(index=False):
            meta = {
                "member_id": m.member_id,
                "archive_name": m.archive_name,
                "member_name": m.member_name,
                "member_index": m.member_index,
            }
            content = bytes(m.content) if m.content is not None else b""
            if not content:
                out.append(_member_row(meta, EMPTY))
                continue
            text, encoding = decode(content)
            sep = detect_separator(text) if detect else ";"
            if sep is None:
                out.append(_member_row(meta, UNREADABLE, encoding=encoding))
                continue
            if split_bytes is not None and len(content) > split_bytes and not headers_only:
                del text
                header, pieces, kept, overlong = split_member(content, encoding, sep, split_bytes)
                for idx, (lo, hi, first_record, kept_before) in enumerate(pieces):
                    # A frame of its own, so that no more than one piece waits.
                    yield pd.DataFrame([dict(
                        meta, kind=CHUNK, chunk_idx=idx, record_no=first_record, kept_no=kept_before,
                        encoding=encoding, separator=sep, header=list(header), body=content[lo:hi],
                    )])
                out.append(_member_row(
                    meta, PARSED, encoding=encoding, separator=sep, header=list(header), records=kept, overlong=overlong,
                ))
                continue
            header, records = member_records(text, sep)
            if headers_only:
                out.append(_member_row(meta, PARSED, encoding=encoding, separator=sep, header=list(header)))
                continue
            kept = overlong = 0
            for row in _record_rows(meta, records, len(header), _slots(header, columns)):
                if row["kind"] == OVERLONG:
                    overlong += 1
                else:
                    kept += 1
                out.append(row)
                if len(out) >= CHUNK_ROWS:
                    yield pd.DataFrame(out)
                    out = []
            out.append(
                _member_row(
                    meta, PARSED, encoding=encoding, separator=sep, header=list(header),
                    records=kept, overlong=overlong,
                )
            )
            if len(out) >= CHUNK_ROWS:
                yield pd.DataFrame(out)
                out = []
    if out:
        yield pd.DataFrame(out)


def parse_chunks(batches: Iterator[pd.DataFrame], columns: Sequence[str]) -> Iterator[pd.DataFrame]:
    """Parse the record-aligned pieces that ``parse_wide`` cut from large
    members, numbering records from each piece's first record number."""
    out: list[dict] = []
    for batch in batches:
        for c in batch.itertuples(index=False):
            meta = {
                "member_id": c.member_id,
                "archive_name": c.archive_name,
                "member_name": c.member_name,
                "member_index": c.member_index,
            }
            header = list(c.header)
            rows = reader(bytes(c.body).decode(c.encoding), c.separator)
            first = int(c.record_no)

            def numbered(rows=rows, first=first):
                n = first - 1
                for fields in rows:
                    if not fields:
                        continue
                    n += 1
                    yield n, fields

            for row in _record_rows(meta, numbered(), len(header), _slots(header, columns), int(c.kept_no)):
                out.append(row)
                if len(out) >= CHUNK_ROWS:
                    yield pd.DataFrame(out)
                    out = []
    if out:
        yield pd.DataFrame(out)


def parse_long(batches: Iterator[pd.DataFrame], sep: str = ";") -> Iterator[pd.DataFrame]:
    """Parse members with a fixed separator into one row per (record, header
    column). Empty cells and columns past a short record's end are null;
    records longer than the header produce no cells and are counted in the
    member's row instead."""
    out: list[dict] = []
    for batch in batches:
        for m in batch.itertuples(index=False):
            content = bytes(m.content) if m.content is not None else b""
            if not content:
                out.append({"member_id": m.member_id, "kind": MEMBER, "member_status": EMPTY, "overlong": 0})
                continue
            text, encoding = decode(content)
            header, records = member_records(text, sep)
            width = len(header)
            overlong = 0
            for record_no, fields in records:
                if len(fields) > width:
                    overlong += 1
                    continue
                for pos, name in enumerate(header):
                    v = fields[pos] if pos < len(fields) else None
                    out.append({
                        "member_id": m.member_id, "kind": RECORD, "record_no": record_no,
                        "col_pos": pos + 1, "column_name": name, "value": None if v == "" else v,
                    })
                if len(out) >= CHUNK_ROWS:
                    yield pd.DataFrame(out)
                    out = []
            out.append({
                "member_id": m.member_id, "kind": MEMBER, "member_status": PARSED,
                "encoding": encoding, "overlong": overlong,
            })
    if out:
        yield pd.DataFrame(out)


def conform_frame(frame: pd.DataFrame, names: list[str]) -> pd.DataFrame:
    """Give a parser chunk exactly the output columns, missing values as None."""
    frame = frame.reindex(columns=names).astype(object)
    return frame.where(frame.notna(), None)


def wide_batches(batches, names, columns, detect, headers_only, split_bytes=None):
    """``mapInPandas`` body for ``parse_wide``."""
    for frame in parse_wide(batches, columns, detect, headers_only, split_bytes):
        yield conform_frame(frame, names)


def chunk_batches(batches, names, columns):
    """``mapInPandas`` body for ``parse_chunks``."""
    for frame in parse_chunks(batches, columns):
        yield conform_frame(frame, names)


def long_batches(batches, names, sep):
    """``mapInPandas`` body for ``parse_long``."""
    for frame in parse_long(batches, sep):
        yield conform_frame(frame, names)
