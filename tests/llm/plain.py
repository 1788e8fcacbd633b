"""Brute-force reference implementations of the corpus operators in pure Python."""

import base64
import hashlib
import os
import re
from collections import Counter
from fractions import Fraction
from functools import cache
from pathlib import Path

import tiktoken
import xxhash

Doc = tuple[int | None, str | None]

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_words(text: str | None) -> list[str]:
    return [word for word in re.split(_WHITESPACE_PATTERN, text or "") if word]


def sort_by_id(docs: list[Doc]) -> list[Doc]:
    return sorted(docs, key=lambda doc: (doc[0] is None, doc[0]))


def exact_copies(docs: list[Doc]) -> list[tuple]:
    """Group exact duplicates and return (doc ID, retained ID, group size, is retained) for each document."""
    groups: dict[str, list] = {}
    for doc_id, text in sort_by_id(docs):
        groups.setdefault(re.sub(_WHITESPACE_PATTERN, " ", text or ""), []).append(
            doc_id
        )
    return [
        (doc_id, ids[0], len(ids), i == 0)
        for ids in groups.values()
        for i, doc_id in enumerate(ids)
    ]


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(1, len(words) - shingle_size + 1)) if words else []
    bits = [
        f"{xxhash.xxh64(' '.join(words[start : start + shingle_size]), seed=42).intdigest():064b}"
        for start in starts
    ]
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(bits)))
            for column in zip(*bits, strict=True)
        ),
        2,
    )


def find_connected_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    labels = [-1] * len(fingerprints)
    for root in range(len(fingerprints)):
        if labels[root] < 0:
            labels[root], queue = root, [fingerprints[root]]
            for current in queue:
                for i, candidate in enumerate(fingerprints):
                    if (
                        labels[i] < 0
                        and (current ^ candidate).bit_count() <= max_distance
                    ):
                        labels[i] = root
                        queue.append(candidate)
    return labels


def near_copies(docs: list[Doc], max_distance: int = 4) -> list[tuple]:
    """Cluster near-duplicates and return (doc ID, unsigned fingerprint, component ID) for each document."""
    ids = [doc_id for doc_id, _ in sort_by_id(docs)]
    fingerprints = [simhash(text) for _, text in sort_by_id(docs)]
    return list(
        zip(
            ids,
            fingerprints,
            [
                ids[root]
                for root in find_connected_components(fingerprints, max_distance)
            ],
            strict=True,
        )
    )


def quality_counts(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated windows."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(8)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@cache
def tokenizer(file_name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = (Path(os.environ["TOKENIZER_DIR"]) / file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        file_name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def compute_mix_targets(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    capped: dict = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        rate = Fraction(budget - sum(capped.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        over_cap = [
            source
            for source in uncapped_weights
            if rate * uncapped_weights[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: rate * weight for source, weight in uncapped_weights.items()
            }
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def without_repeated_bytes(docs: list[Doc], length: int) -> list[tuple]:
    """Remove repeated byte sequences and return (doc ID, byte count, removed spans, remaining bytes) rows."""
    texts = [(text or "").encode() for _, text in docs]
    counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    rows = []
    for (doc_id, _), text in zip(docs, texts, strict=True):
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"x" * length
        remaining_bytes = b"".join(
            text[match.start() : match.end()] for match in re.finditer(b"\0+", mask)
        )
        rows.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", mask)],
                remaining_bytes,
            )
        )
    return rows


def find_pii(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each email address, IP address, card number and phone number."""

    def is_valid(kind: str, match: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return all(
                len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
                for octet in match.split(".")
            )
        return {
            "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    # Skip the email and IP patterns when their required character is absent: they take quadratic time on long runs.
    kinds = [
        kind
        for kind in _PII_PATTERNS
        if {"email": "@", "ip": "."}.get(kind, "") in (text or "")
    ]
    matches = [
        (kind, match)
        for kind in kinds
        for match in re.finditer(_PII_PATTERNS[kind], text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def split_host_and_path(url: str | None) -> tuple[str, str]:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    return host.encode().lower().decode(), slash + path


def without_repeated_windows(docs: list[Doc], window_size: int) -> list[tuple]:
    """Deduplicate word windows and return (doc ID, word count, removed word count, remaining text) rows."""
    seen, rows = set(), []
    for doc_id, text in sort_by_id(docs):
        words, removed = split_words(text), set()
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        remaining_words = [word for i, word in enumerate(words) if i not in removed]
        rows.append((doc_id, len(words), len(removed), " ".join(remaining_words)))
    return rows
