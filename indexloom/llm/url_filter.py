"""URL filtering: match each canonical URL against all glob rules at once with a bit-parallel automaton (Shift-And).

Each rule character maps to one bit of a state vector made of as many 64-bit words as needed. For each
URL byte, the state is shifted left by one and masked with the bits that accept that byte, while wildcard
bits stay set through self-loops. The cost per URL is therefore independent of which rules match.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_extract, translate

from indexloom.llm.arrays import offsets
from indexloom.llm.urls import canonical_host, canonical_path

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_STATE_WORDS_PER_BATCH = 1 << 16
_BYTES = np.arange(256)
_IS_UTF8_CONTINUATION = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches a host and its subdomains by path prefix. Host and path support `*` and `?` wildcards.

    Matching rules are ranked by highest `priority`, then longest pattern, then block over allow, then input order.
    Host and path must be in canonical form.
    """

    verdict: str
    host: str
    path: str = "/"
    priority: int = 0

    def __post_init__(self):
        if (
            self.verdict not in (ALLOW, BLOCK)
            or "/" in self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(
                f"{self} needs the verdict allow or block, a host, and a path that is empty or absolute"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


# Gambling, pharma, adult, advertising and spam hosts. Any rule with the default priority overrides these.
HOST_BLOCKLIST = tuple(
    UrlRule(BLOCK, host, "", priority=-1)
    for host in (
        *(
            "*casino*",
            "*poker*",
            "bets.*",
            "*-bets.*",
            "*pills*",
            "*viagra*",
            "*porn*",
            "adult.*",
            "adult-*",
        ),
        *("ads.*", "ads-*", "adserver*", "spam.*", "spam-*"),
    )
)


def evaluate_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    *,
    id_column: str = "page_id",
) -> DataFrame:
    """Allow or block each row based on its `url`. Returns the ID column and:

    - `host`: the raw text from the first `://` up to `/`, `?`, `#` or the end, with ASCII letters lowercased;
    - `path`: the raw text after the host, up to `?`, `#` or the end;
    - `canonical`: the canonical host and path, so ports, userinfo, percent-encoding and `..` cannot bypass a rule;
    - `rule` and `verdict`: the name and verdict of the best match for the canonical URL, or null and `default`;
    - `written_rule`: the best matching rule for the raw host and path, or null.

    A null URL, or one without `://`, has an empty host and path. Rows are evaluated independently, including
    duplicates and rows with null IDs. Empty input returns no rows. No shuffle is required.
    """
    ranked_rules = sorted(
        rules, key=lambda rule: (-rule.priority, -len(rule.name), rule.verdict != BLOCK)
    )
    automaton = GlobAutomaton(ranked_rules)
    rule_names = pa.array([*(rule.name for rule in ranked_rules), None], pa.string())
    verdicts = pa.array(
        [*(rule.verdict for rule in ranked_rules), default], pa.string()
    )

    def match_rules(urls: list[tuple[str, str]]) -> np.ndarray:
        return automaton.first_fitting(
            [f".{host}#{path}".encode() for host, path in urls]
        )

    @arrow_udf("canonical string, rule string, verdict string, written_rule string")
    def evaluate_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        raw_urls = list(zip(hosts.to_pylist(), paths.to_pylist(), strict=True))
        canonical = [
            (canonical_host(host), canonical_path(path) if host or path else "")
            for host, path in raw_urls
        ]
        noncanonical_rows = [
            row for row, url in enumerate(raw_urls) if url != canonical[row]
        ]
        matches = match_rules(canonical)
        raw_matches = matches.copy()
        raw_matches[noncanonical_rows] = match_rules(
            [raw_urls[row] for row in noncanonical_rows]
        )
        return pa.record_batch(
            {
                "canonical": pa.array(map("".join, canonical), pa.string()),
                "rule": rule_names.take(matches),
                "verdict": verdicts.take(matches),
                "written_rule": rule_names.take(raw_matches),
            }
        ).to_struct_array()

    url = coalesce("url", lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    url_parts = pages.select(
        id_column,
        host.alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    return url_parts.withColumn("outcome", evaluate_urls("host", "path")).select(
        *url_parts.columns, "outcome.*"
    )


class GlobAutomaton:
    """Glob rules compiled to bit masks. Expects URLs formatted as `.<host>#<path>`, since hosts cannot contain `#`."""

    def __init__(self, rules: Sequence[UrlRule]):
        rule_states = [_build_rule_states(rule) for rule in rules]
        boundaries = offsets(list(map(len, rule_states)))
        self._n_rules = len(rules)
        self._n_words = int(boundaries[-1]) // 64 + 1
        self._enters, self._holds = (
            np.zeros((256, self._n_words), np.uint64) for _ in range(2)
        )
        for bit, (entry_mask, self_loop_mask) in enumerate(
            state for states in rule_states for state in states
        ):
            self._enters[entry_mask, bit // 64] |= np.uint64(1 << bit % 64)
            self._holds[self_loop_mask, bit // 64] |= np.uint64(1 << bit % 64)
        self._last_bits = boundaries[1:] - 1
        self._start, self._accepting = self._with_bits(
            boundaries[:-1]
        ), self._with_bits(self._last_bits)

    def first_fitting(self, urls: list[bytes]) -> np.ndarray:
        """Return the index of the first matching rule for each URL, or the number of rules if none matches."""
        longest_first = np.argsort([-len(url) for url in urls], kind="stable")
        matches = np.empty(len(urls), np.int64)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self._n_words)
        for start in range(0, len(urls), batch_size):
            rows = longest_first[start : start + batch_size]
            accepted = self._run([urls[row] for row in rows]) & self._accepting
            word_indices = (accepted != 0).argmax(axis=1)
            words = accepted[np.arange(len(rows)), word_indices]
            lowest_bits = 64 * word_indices + np.bitwise_count(
                ~words & (words - np.uint64(1))
            )
            matches[rows] = np.where(
                words != 0, np.searchsorted(self._last_bits, lowest_bits), self._n_rules
            )
        return matches

    def _run(self, urls: list[bytes]) -> np.ndarray:
        """Return each URL's final state. URLs must be sorted longest first so the active rows form a prefix."""
        lengths = np.array(list(map(len, urls)))
        data = np.frombuffer(b"".join(urls), np.uint8)
        starts = offsets(lengths)
        states = np.tile(self._start, (len(urls), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active = states[:n_active]
            input_bytes = data[starts[:n_active] + position]
            shifted = active << np.uint64(1)
            shifted[:, 1:] |= active[:, :-1] >> np.uint64(63)
            active &= self._holds[input_bytes]
            active |= shifted & self._enters[input_bytes]
        return states

    def _with_bits(self, bits: np.ndarray) -> np.ndarray:
        flags = np.zeros(64 * self._n_words, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")


def _build_rule_states(rule: UrlRule) -> list[list[np.ndarray]]:
    """Return two byte masks per rule state: one for the transition from the previous state, one for its self-loop."""
    empty_mask, non_separator = _BYTES < 0, _BYTES != ord("#")
    states = [[empty_mask, empty_mask]]
    for byte in b"*." + rule.host.encode().lower() + b"#" + rule.path.encode() + b"*":
        if byte == ord("*"):
            states[-1][1] = non_separator
        elif byte == ord("?"):
            states.append(
                [non_separator & ~_IS_UTF8_CONTINUATION, _IS_UTF8_CONTINUATION]
            )
        else:
            states.append([_BYTES == byte, empty_mask])
    return states
