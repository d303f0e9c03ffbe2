"""Decode PDF strings with font-specific encodings, using each font's embedded character map."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from assayline.functions.arrays import let

_UTF_16 = r"(?:(?!D[89A-F])\p{XDigit}{4}|D[89AB]\p{XDigit}{2}D[C-F]\p{XDigit}{2})+"
_BFCHAR_ENTRY = rf"(?i)<(\p{{XDigit}}{{2,4}})>\s*<({_UTF_16})>"


def decode_page_strings(page: Column) -> Column:
    """Decode the character codes in a page's ``strings``. A string's text is null if any of its codes is unmapped.

    Codes are resolved from the ``bfchar`` entries of the font's ``/ToUnicode`` CMap, falling back to ``uniXXXX`` glyph
    names in its ``/Differences`` array. No heuristics are applied.
    """

    def decode_string(string: Column, font: Column) -> Column:
        codes = F.transform(
            F.regexp_extract_all(string["text"], font["one_code"], 0), _hex_to_int
        )
        chars = F.transform(
            codes,
            lambda code: F.get(
                font["texts"], F.array_position(font["codes"], code) - 1
            ),
        )
        text = let(
            chars,
            lambda decoded: F.when(
                F.forall(decoded, F.isnotnull), F.array_join(decoded, "")
            ),
        )
        return F.when(font.isNull(), string).otherwise(string.withField("text", text))

    def decode_strings(fonts: Column) -> Column:
        return F.zip_with(
            page["strings"],
            page["font_of"],
            lambda string, i: decode_string(string, F.get(fonts, i)),
        )

    return let(F.transform(page["fonts"], _code_table), decode_strings)


def _code_table(definition: Column) -> Column:
    bfchars = F.array_join(
        _extract_all(definition, "(?s)beginbfchar(.*?)endbfchar"), " "
    )
    # Each /Differences run is a starting code followed by the glyph names for consecutive codes.
    runs = _extract_all(
        F.regexp_extract(definition, r"/Differences\s*\[([^\]]*)", 1),
        r"(\d{1,3}(?:\s*/[^\s/]+)++)",
    )
    glyph_codes = F.transform(
        runs,
        lambda run: let(
            F.regexp_extract(run, r"\d+", 0).cast("int"),
            lambda start_code: F.sequence(
                start_code, start_code + F.regexp_count(run, F.lit("/")) - 1
            ),
        ),
    )
    glyph_names = _extract_all(F.array_join(runs, " "), r"/([^\s/]+)")
    glyph_hex = F.transform(
        glyph_names,
        lambda name: F.regexp_substr(name, F.lit(rf"(?i)(?<=^uni){_UTF_16}$")),
    )
    return F.struct(
        F.when(definition.rlike(r"/Identity-|/Type0\b"), ".{1,4}")
        .otherwise("..")
        .alias("one_code"),
        F.concat(
            F.transform(_extract_all(bfchars, _BFCHAR_ENTRY), _hex_to_int),
            F.flatten(glyph_codes),
        ).alias("codes"),
        F.transform(
            F.concat(_extract_all(bfchars, _BFCHAR_ENTRY, 2), glyph_hex),
            _decode_utf16_hex,
        ).alias("texts"),
    )


def _extract_all(text: Column, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), group)


def _hex_to_int(hex_string: Column) -> Column:
    return F.conv(hex_string, 16, 10).cast("int")


def _decode_utf16_hex(hex_string: Column) -> Column:
    return F.decode(F.unhex(hex_string), "UTF-16BE")
