"""Brute-force, single-process reading of dump files, used as the expected side in tests.

It walks a whole file's text character by character, the obvious way, so it
shares no code or regular expressions with the Spark implementation.
"""

from __future__ import annotations


def parse_file(text: str, delim: str, damaged: list[int] | None = None) -> list[tuple[int, list[str | None]]]:
    """Records of one file's text: (start line, field values).

    With a list ``damaged``, a record with a field that never closes ends with
    the line that opens it, and its start line is added to the list.
    """
    out = []
    i, n, line = 0, len(text), 1
    while i < n:
        start_line = line
        fields: list[str | None] = []
        while True:
            # one field
            if i < n and text[i] == '"':
                opened = i, line
                i += 1
                buf = []
                closed = False
                while i < n:
                    c = text[i]
                    if c == "\\" and i + 1 < n:
                        if text[i + 1] == "\n":
                            line += 1
                        buf.append(text[i + 1])
                        i += 2
                        continue
                    if c == '"':
                        closed = True
                        i += 1
                        break
                    if c == "\n":
                        line += 1
                    buf.append(c)
                    i += 1
                if not closed and damaged is not None:
                    damaged.append(start_line)
                    i, line = text.index("\n", opened[0]), opened[1]
                    buf = [text[opened[0] : i]]
                if closed:
                    while i < n and text[i] not in (delim, "\n"):
                        buf.append(text[i])
                        i += 1
                fields.append("".join(buf))
            else:
                j = i
                while j < n and text[j] not in (delim, "\n"):
                    j += 1
                raw = text[i:j]
                fields.append(raw if raw != "" else None)
                i = j
            if i < n and text[i] == delim:
                i += 1
                continue
            if i < n and text[i] == "\n":
                i += 1
                line += 1
            break
        out.append((start_line, fields))
    return out


def file_text(lines: list[tuple[int, str]]) -> str:
    """A file's text: its lines in line order joined with LF, plus a final LF."""
    return "".join(t + "\n" for _, t in sorted(lines))
