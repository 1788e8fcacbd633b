"""Tokenization using the full word-boundary rules of Unicode Standard Annex 29, as one JVM regular expression.

The simple analyzer in `text` gives the same results on ordinary prose. Here `1,299.00` and `a:b` are one
token each and `v.2` is two; Katakana, Hebrew quotes, South-East Asian scripts and emoji have their own rules.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    flatten,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
    when,
)

from indexloom.functions.text import HAN

# Search backends split longer tokens into chunks of this many characters.
MAX_TOKEN_LENGTH = 255

# The Word_Break classes as defined in the annex; the JVM does not support this property.
_NUMERIC = (
    r"[\p{Nd}\u0600-\u0605\u066B\u06DD\u0890\u0891\u08E2\u19DA\x{110BD}\x{110CD}]"
)
_EXTEND = rf"[\p{{M}}\uFF9E\uFF9F\x{{1F3FB}}-\x{{1F3FF}}[\p{{Cf}}&&[^\u070F\u200B{_NUMERIC}]]]"
_KATAKANA = r"[\p{IsKatakana}\u3031-\u3035\u309B\u309C\u30A0\u30FC\uFF70]"
_SOUTH_EAST_ASIAN = (
    r"[[\p{IsThai}\p{IsLao}\p{IsMyanmar}\p{IsKhmer}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}\p{IsAhom}]"
    r"&&[\p{L}\p{M}\u109E\u109F\u19DE\u19DF\u1AA0-\u1AA6\u1AA8-\u1AAD\uAA77-\uAA79\uAADE\uAADF"
    r"\x{1173A}\x{1173B}\x{1173F}]&&[^\u1A7F]]"
)
_HEBREW = r"[\p{Lo}&&\p{IsHebrew}]"
_LETTER = (
    r"[a-zA-Z\u00B8\u02C2-\u02C5\u02D2-\u02D7\u02DE\u02DF\u02E5-\u02FF\u055A-\u055C\u055E\u058A\u05F3\u070F"
    r"\uA708-\uA721\uA789\uA78A\uAB5B"
    rf"[\p{{IsAlphabetic}}&&[^\p{{IsIdeographic}}\p{{IsHiragana}}{_KATAKANA}{_SOUTH_EAST_ASIAN}{_EXTEND}]]]"
)
_MID_NUM_LET = r"'.\u2018\u2019\u2024\uFE52\uFF07\uFF0E"
_MID_LETTER = rf"[{_MID_NUM_LET}:\u00B7\u0387\u055F\u05F4\u2027\uFE13\uFE55\uFF1A]"
_MID_NUM = rf"[{_MID_NUM_LET},;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE50\uFE54\uFF0C\uFF1B]"
_CONNECTOR = r"[\p{Pc}\u202F]"
_JOINER = r"\u200D"
_KEYCAP = r"\uFE0F?\u20E3"
_REGIONAL_INDICATOR = r"[\x{1F1E6}-\x{1F1FF}]"
# The ranges of the Unicode property Extended_Pictographic.
_PICTOGRAPH = (
    r"[\u00A9\u00AE\u203C\u2049\u2122\u2139\u2194-\u2199\u21A9\u21AA\u231A\u231B\u2328\u23CF\u23E9-\u23F3\u23F8-\u23FA"
    r"\u24C2\u25AA\u25AB\u25B6\u25C0\u25FB-\u25FE\u2600-\u2604\u260E\u2611\u2614\u2615\u2618\u261D\u2620\u2622\u2623"
    r"\u2626\u262A\u262E\u262F\u2638-\u263A\u2640\u2642\u2648-\u2653\u265F\u2660\u2663\u2665\u2666\u2668\u267B"
    r"\u267E\u267F\u2692-\u2697\u2699\u269B\u269C\u26A0\u26A1\u26A7\u26AA\u26AB\u26B0\u26B1\u26BD\u26BE\u26C4\u26C5"
    r"\u26C8\u26CE\u26CF\u26D1\u26D3\u26D4\u26E9\u26EA\u26F0-\u26F5\u26F7-\u26FA\u26FD\u2702\u2705\u2708-\u270D\u270F"
    r"\u2712\u2714\u2716\u271D\u2721\u2728\u2733\u2734\u2744\u2747\u274C\u274E\u2753-\u2755\u2757\u2763\u2764"
    r"\u2795-\u2797\u27A1\u27B0\u27BF\u2934\u2935\u2B05-\u2B07\u2B1B\u2B1C\u2B50\u2B55\u3030\u303D\u3297\u3299"
    r"\x{1F004}\x{1F02C}-\x{1F02F}\x{1F094}-\x{1F09F}\x{1F0AF}\x{1F0B0}\x{1F0C0}\x{1F0CF}\x{1F0D0}\x{1F0F6}-\x{1F0FF}"
    r"\x{1F170}\x{1F171}\x{1F17E}\x{1F17F}\x{1F18E}\x{1F191}-\x{1F19A}\x{1F1AF}-\x{1F1E5}\x{1F201}-\x{1F20F}\x{1F21A}"
    r"\x{1F22F}\x{1F232}-\x{1F23A}\x{1F23C}-\x{1F23F}\x{1F249}-\x{1F25F}\x{1F266}-\x{1F321}\x{1F324}-\x{1F393}"
    r"\x{1F396}\x{1F397}\x{1F399}-\x{1F39B}\x{1F39E}-\x{1F3F0}\x{1F3F3}-\x{1F3F5}\x{1F3F7}-\x{1F3FA}"
    r"\x{1F400}-\x{1F4FD}\x{1F4FF}-\x{1F53D}\x{1F549}-\x{1F54E}\x{1F550}-\x{1F567}\x{1F56F}\x{1F570}"
    r"\x{1F573}-\x{1F57A}\x{1F587}\x{1F58A}-\x{1F58D}\x{1F590}\x{1F595}\x{1F596}\x{1F5A4}\x{1F5A5}\x{1F5A8}"
    r"\x{1F5B1}\x{1F5B2}\x{1F5BC}\x{1F5C2}-\x{1F5C4}\x{1F5D1}-\x{1F5D3}\x{1F5DC}-\x{1F5DE}\x{1F5E1}\x{1F5E3}\x{1F5E8}"
    r"\x{1F5EF}\x{1F5F3}\x{1F5FA}-\x{1F64F}\x{1F680}-\x{1F6C5}\x{1F6CB}-\x{1F6D2}\x{1F6D5}-\x{1F6E5}\x{1F6E9}"
    r"\x{1F6EB}-\x{1F6F0}\x{1F6F3}-\x{1F6FF}\x{1F7DC}-\x{1F7F0}\x{1F80C}-\x{1F80F}\x{1F848}-\x{1F84F}"
    r"\x{1F85A}-\x{1F85F}\x{1F888}-\x{1F88F}\x{1F8AE}\x{1F8AF}\x{1F8BC}-\x{1F8BF}\x{1F8C2}-\x{1F8CF}"
    r"\x{1F8D9}-\x{1F8FF}\x{1F90C}-\x{1F93A}\x{1F93C}-\x{1F945}\x{1F947}-\x{1F9FF}\x{1FA58}-\x{1FA5F}"
    r"\x{1FA6E}-\x{1FAFF}\x{1FC00}-\x{1FFFD}]"
)
CHARACTER_CLASSES = {
    r"\p{WB=Extend}\p{WB=Format}\p{WB=ZWJ}": _EXTEND,
    r"\p{WB=Katakana}": _KATAKANA,
    r"\p{WB=Hebrew_Letter}": _HEBREW,
    r"\p{WB=ALetter}\p{WB=Hebrew_Letter}": _LETTER,
    r"\p{WB=Numeric}": _NUMERIC,
    r"\p{WB=MidLetter}\p{WB=MidNumLet}\p{WB=Single_Quote}": _MID_LETTER,
    r"\p{WB=MidNum}\p{WB=MidNumLet}\p{WB=Single_Quote}": _MID_NUM,
    r"\p{WB=ExtendNumLet}": _CONNECTOR,
    r"\p{WB=Regional_Indicator}": _REGIONAL_INDICATOR,
    r"\p{Line_Break=Complex_Context}": _SOUTH_EAST_ASIAN,
    r"\p{Extended_Pictographic}": _PICTOGRAPH,
}

# WB4: combining marks and format characters attach to the preceding character.
_TAIL = f"{_EXTEND}*+"
# WB5 to WB12: do not break within alphanumeric runs, or at one punctuation mark between two letters or two digits.
_ALPHANUMERIC = (
    f'{_HEBREW}{_TAIL}"{_TAIL}(?={_HEBREW})'
    f"|{_LETTER}{_TAIL}(?:{_MID_LETTER}{_TAIL}(?={_LETTER}))?+"
    f"|{_NUMERIC}{_TAIL}(?:{_MID_NUM}{_TAIL}(?={_NUMERIC}))?+"
)
# WB7a: an apostrophe attaches to a preceding Hebrew letter, and ends the word unless a letter follows.
_HEBREW_END = f"{_HEBREW}{_TAIL}'{_TAIL}(?!{_LETTER})"
# WB13: do not break between Katakana characters.
_KATAKANA_RUN = f"(?:{_KATAKANA}{_TAIL})++"
_ALPHANUMERIC_RUN = f"(?:(?!{_HEBREW_END})(?:{_ALPHANUMERIC}))++"
# WB13a and WB13b: connector punctuation joins runs of either kind.
_CONNECTORS = f"(?:{_CONNECTOR}{_TAIL})++"
_WORD = (
    f"(?:(?={_CONNECTOR})(?<!{_CONNECTOR}){_CONNECTORS})?+(?={_LETTER}|{_NUMERIC}|{_KATAKANA})"
    f"(?:(?:{_ALPHANUMERIC_RUN}|{_KATAKANA_RUN}){_CONNECTORS})*+"
    f"(?:{_KATAKANA_RUN}|(?:{_ALPHANUMERIC_RUN})?+(?:{_HEBREW_END})?+)"
)
# WB3c: do not break within emoji ZWJ sequences. WB15 and WB16: pairs of regional indicators form flags.
_EMOJI = (
    rf"{_PICTOGRAPH}{_TAIL}(?:(?<={_JOINER}){_PICTOGRAPH}{_TAIL})*+"
    rf"|(?:{_REGIONAL_INDICATOR}{_TAIL}){{2}}|[#*]{_KEYCAP}{_TAIL}"
)
_SEGMENT = rf"(?! )(?:[a-z]++(?= |\z)|{HAN}{_TAIL}|{_WORD}|\p{{IsHiragana}}{_TAIL}|(?:{_SOUTH_EAST_ASIAN}{_TAIL})++|{_EMOJI})"


def unicode_tokens(text: Column) -> Column:
    """Return the lowercased segments that contain a word, number, ideograph or emoji."""
    # Search backends lowercase per code point, which differs from whole-string lowercasing only for these two.
    lowercased = lower(replace(replace(text, lit("Σ"), lit("σ")), lit("İ"), lit("i")))
    segments = regexp_extract_all(lowercased, lit(_SEGMENT), 0)
    chunk_pattern = lit(f"(?s).{{1,{MAX_TOKEN_LENGTH}}}+")

    def split_long_segment(segment: Column) -> Column:
        is_long = octet_length(segment) > MAX_TOKEN_LENGTH
        return when(is_long, regexp_extract_all(segment, chunk_pattern, 0)).otherwise(
            array(segment)
        )

    return when(octet_length(text) <= MAX_TOKEN_LENGTH, segments).otherwise(
        flatten(transform(segments, split_long_segment))
    )
