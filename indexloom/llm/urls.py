"""URL canonicalization: normalize common variants of a URL to one form (based on RFC 3986, section 6.2)."""

import re
import string
from urllib.parse import unquote

_PORT = re.compile(r":[0-9]*\Z")
# Matches one percent-encoded ASCII character or a run of percent-encoded non-ASCII bytes.
_ESCAPES = re.compile(r"%[0-7][0-9A-Fa-f]|(?:%[89A-Fa-f][0-9A-Fa-f])+")
# ASCII characters that are equivalent to their percent-encoded form.
_UNRESERVED = frozenset(string.ascii_letters + string.digits + "-._~")


def canonical_host(authority: str) -> str:
    """Strip userinfo, port and trailing dots, decode unnecessary percent-encoding and lowercase ASCII letters."""
    host = _PORT.sub("", authority.rpartition("@")[2])
    return _ESCAPES.sub(_unescape, host).encode().lower().decode().rstrip(".")


def canonical_path(path: str) -> str:
    """Return the absolute path with unnecessary escapes decoded, repeated slashes collapsed and `.`/`..` resolved."""
    segments = _ESCAPES.sub(_unescape, path).split("/")
    resolved = []
    for segment in segments:
        if segment == "..":
            del resolved[-1:]
        elif segment not in ("", "."):
            resolved.append(segment)
    if segments[-1] in ("", ".", ".."):
        resolved.append("")
    return "/" + "/".join(resolved)


def _unescape(escapes: re.Match) -> str:
    decoded = unquote(escapes[0])
    is_safe_to_decode = (
        decoded in _UNRESERVED
        if decoded.isascii()
        else "\N{REPLACEMENT CHARACTER}" not in decoded
    )
    return decoded if is_safe_to_decode else escapes[0].upper()
