import random
from itertools import pairwise

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, length, lit, regexp_extract_all

from indexloom import Readings
from indexloom.functions.pinyin import (
    to_pinyin_key,
    to_pinyin_tokens,
    get_token_readings,
)
from indexloom.functions.segmentation import CHARACTER_CLASSES, unicode_tokens
from indexloom.functions.text import (
    MARK_END,
    MARK_START,
    highlight_terms,
    split_passages,
    tokens,
)
from indexloom.queries.mapping import analyze_full_segmentation
from tests.comparing import connect
from tests.helpers import evaluate

READINGS = Readings({"中": ["zhong"], "行": ["xing", "hang"], "𠀀": ['q"\\']})
LETTERS = "abZİΣΑß1３½_ .'’-\n中〇々𠀀𱍐あカ📦\N{COMBINING ACUTE ACCENT}"
WORD_BREAK_SAMPLES = "ab1٣_ .,:;'’\"-\nאב中あカー한📦👩🇩🇪🏽\N{COMBINING ACUTE ACCENT}\N{ZERO WIDTH JOINER}\N{SOFT HYPHEN}"
_WORD_BREAKS = """
    ALetter Hebrew_Letter Numeric Katakana ExtendNumLet MidLetter MidNum MidNumLet
    Single_Quote Double_Quote Extend Format ZWJ Regional_Indicator
""".split()
_JOINED_PICTOGRAPHS = regex.compile(
    r"\p{Extended_Pictographic}.*\N{ZERO WIDTH JOINER}\p{Extended_Pictographic}"
)
_WORD_BREAK = regex.compile(
    "|".join(rf"(?P<{name}>\p{{Word_Break={name}}})" for name in _WORD_BREAKS)
    + "|(?P<Other>)"
)


def random_texts(alphabet: str, count: int = 3000) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(count)]


def simple_tokens(text: str) -> list[str]:
    def is_word_char(character: str) -> bool:
        return bool(regex.match(r"(?!\p{Han})[\p{L}\p{N}\p{M}_]", character))

    segments, text = [""], text.lower()
    for i, character in enumerate(text):
        if is_word_char(character) or (
            character in "'’." and segments[-1] and is_word_char(text[i + 1 : i + 2])
        ):
            segments[-1] += character
        else:
            segments += [character, ""] if regex.match(r"\p{Han}", character) else [""]
    return [token for token in segments if token]


def uax29_tokens(text: str) -> list[str]:
    """Tokenize text by evaluating the UAX #29 word-boundary rules at each candidate boundary."""
    units = regex.findall(r"(?s).[\p{WB=Extend}\p{WB=Format}\p{WB=ZWJ}]*", text.lower())
    break_classes = [None, *[_WORD_BREAK.match(unit).lastgroup for unit in units], None]
    letters = {"ALetter", "Hebrew_Letter"}
    quotes = {"MidNumLet", "Single_Quote"}

    def is_mid_token_punctuation(before: str, middle: str, after: str) -> bool:
        return (
            ({before, after} <= letters and middle in quotes | {"MidLetter"})
            or (before == after == "Numeric" and middle in quotes | {"MidNum"})
            or (before == after == "Hebrew_Letter" and middle == "Double_Quote")
        )

    segments = units[:1]
    for i, (previous, unit) in enumerate(pairwise(units), start=1):
        far_left, left, right, far_right = break_classes[i - 1 : i + 3]
        should_join = (
            {left, right} <= letters | {"Numeric", "ExtendNumLet"}
            or {left, right} <= {"Katakana", "ExtendNumLet"}
            or is_mid_token_punctuation(far_left, left, right)
            or is_mid_token_punctuation(left, right, far_right)
            or (left, right) == ("Hebrew_Letter", "Single_Quote")
            or (left == right == "Regional_Indicator" and segments[-1] == previous)
            or _JOINED_PICTOGRAPHS.fullmatch(previous + unit[0])
        )
        segments[-1:] = [segments[-1] + unit] if should_join else [segments[-1], unit]
    token_pattern = regex.compile(
        r"[\p{L}\p{Nd}\p{Extended_Pictographic}]|\p{Regional_Indicator}.*\p{Regional_Indicator}"
    )
    return [segment for segment in segments if token_pattern.search(segment)]


def test_standard_tokens(spark):
    texts = ["Ka'ro-X2, 3.14.", "abc中文 a..b", "", None]
    assert evaluate(spark, tokens, texts) == [
        ["ka'ro", "x2", "3.14"],
        ["abc", "中", "文", "a", "b"],
        [],
        None,
    ]


def test_standard_tokens_match_reference_tokenizer(spark):
    texts = random_texts(LETTERS)
    assert evaluate(spark, tokens, texts) == [simple_tokens(text) for text in texts]


def test_unicode_tokens_match_uax29_rules(spark):
    texts = random_texts(WORD_BREAK_SAMPLES, 6000)
    for text, actual in zip(texts, evaluate(spark, unicode_tokens, texts), strict=True):
        assert actual == uax29_tokens(text), ascii(text)


def test_unicode_tokens_keep_thai_runs_and_split_long_words(spark):
    texts = ["1,299.00 v.2 ภาษาไทย", "𐐨" * 300, None]
    assert evaluate(spark, unicode_tokens, texts) == [
        ["1,299.00", "v", "2", "ภาษาไทย"],
        ["𐐨" * 255, "𐐨" * 45],
        None,
    ]


def test_character_classes_match_unicode_properties(spark):
    code_points = [code for code in range(0xF0000) if not 0xD800 <= code < 0xE000]
    known_chars = regex.sub(r"\p{Cn}", "", "".join(map(chr, code_points)))
    patterns = [r"\P{Cn}", *CHARACTER_CLASSES.values()]

    def extract_matches(text):
        return array(
            *[
                array_join(regexp_extract_all(text, lit(pattern), 0), "")
                for pattern in patterns
            ]
        )

    assigned, *actual = evaluate(spark, extract_matches, [known_chars])[0]
    differences = {
        name: [
            f"{ord(char):X}"
            for char in sorted(
                set(matched) & set(assigned) ^ set(regex.findall(f"[{name}]", assigned))
            )
        ]
        for name, matched in zip(CHARACTER_CLASSES, actual, strict=True)
    }
    assert not any(differences.values()), str(differences)


def test_unicode_tokens_lowercase_per_code_point_and_handle_many_combining_marks(spark):
    text_with_marks = "א" + "\N{HEBREW POINT SHEVA}" * 20 + "'"
    actual = evaluate(
        spark, unicode_tokens, ["ΟΔΟΣ İzmir ✓ ☆ ❝ ✔", f"{text_with_marks}1"]
    )
    assert actual == [["οδοσ", "izmir", "✔"], [text_with_marks, "1"]]


def test_segmentation_job_covers_all_texts(spark, awkward_dir):
    texts = connect(awkward_dir).sql(
        "UNPIVOT (SELECT pos, item_name, title, summary, brand FROM source_records) ON * EXCLUDE pos"
    )
    expected = {
        (pos, name): (
            " ".join(uax29_tokens(text)),
            uax29_tokens(text) == simple_tokens(text),
        )
        for pos, name, text in texts.fetchall()
    }
    actual = analyze_full_segmentation(spark, awkward_dir).collect()
    assert {
        (row.pos, row.field_name): (row.tokens, row.same_as_simple) for row in actual
    } == expected


@pytest.mark.parametrize("analyze", [tokens, unicode_tokens])
def test_large_texts_are_not_truncated(spark, analyze):
    texts = ["word " * 200_000, "a." * 200_000, "_" * 200_000 + "a"]
    assert evaluate(
        spark, lambda text: length(array_join(analyze(text), "")), texts
    ) == [800_000, 399_999, 200_001]


def test_highlights_exactly_the_requested_tokens(spark):
    texts = random_texts(LETTERS)
    highlighted = evaluate(
        spark, lambda text: highlight_terms(text, F.slice(tokens(text), 1, 2)), texts
    )
    for text, result in zip(texts, highlighted, strict=True):
        words = simple_tokens(text)
        assert result.replace(MARK_START, "").replace(MARK_END, "") == text
        highlighted_words = regex.findall(
            f"{MARK_START}(.*?){MARK_END}", result.lower()
        )
        assert highlighted_words == [word for word in words if word in words[:2]]


def test_split_passages_preserves_tokens(spark):
    texts = random_texts(LETTERS.replace("Σ", ""))
    for text, passages in zip(
        texts, evaluate(spark, lambda text: split_passages(text, 3), texts), strict=True
    ):
        assert [
            token for passage in passages for token in simple_tokens(passage)
        ] == simple_tokens(text)


def test_transliteration(spark):
    texts = ["中X 𠀀缺行", "", None]
    assert evaluate(spark, lambda text: to_pinyin_key(text, READINGS), texts) == [
        'zhongx q"\\缺xing',
        "",
        None,
    ]
    transliterated = evaluate(
        spark, lambda text: to_pinyin_tokens(tokens(text), READINGS), texts
    )
    assert transliterated == [["zhong", "x", 'q"\\', "缺", "xing"], [], None]
    assert evaluate(
        spark, lambda text: get_token_readings(text, READINGS), ["行", "行行"]
    ) == [["xing", "hang"], ["行行"]]
    assert evaluate(spark, lambda text: to_pinyin_key(text, Readings({})), ["中"]) == [
        "中"
    ]
