"""File-name globs as Java regular expressions, for `rlike` and file readers."""

from __future__ import annotations


def glob_to_regex(glob: str, star_crosses_slash: bool = True, any_one: bool = True) -> str:
    """Anchored regex for a glob: `*` any run of characters, `?` one
    character (itself without `any_one`), everything else literal and
    case-sensitive.

    Log shippers match their pattern against the whole path, where `*` also
    crosses `/`; pass `star_crosses_slash=False` for name-only matching
    that stops at folder boundaries.
    """
    star = ".*" if star_crosses_slash else "[^/]*"
    one = "." if star_crosses_slash else "[^/]"
    out = ["^"]
    for ch in glob:
        if ch == "*":
            out.append(star)
        elif ch == "?" and any_one:
            out.append(one)
        elif ch.isalnum() and ch.isascii():
            out.append(ch)
        else:
            out.append("\\" + ch)
    out.append("$")
    return "".join(out)
