"""Normalise common word obfuscations: homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata

# Maps lowercase Cyrillic and Greek letters to the Latin letters they or their capitals resemble.
_HOMOGLYPHS = {
    **str.maketrans("авеёкмнорстухѕіјԁԛԝ", "abeekmhopctyxsijdqw"),
    **str.maketrans("αβειηκμνορτυχ", "abeinkmvoptux"),
}

# Maps leetspeak digits and symbols to the letters they replace.
_SUBSTITUTIONS = str.maketrans("01345789@$!", "oieastbgasi")

# Matches digits and leetspeak symbols before a letter, or digits after one. Standalone numbers
# and trailing punctuation are not obfuscation.
_IN_WORD = re.compile(r"[0-9@$!](?:[0-9@$!]{0,7}(?=[^\W\d_])|(?<=[^\W\d_][0-9])[0-9]*)")


class _NormalisationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's mapping."""

    def __missing__(self, code_point: int) -> int | None:
        category = unicodedata.category(chr(code_point))
        if category == "Cf":
            self[code_point] = None
        else:
            self[code_point] = (
                _HOMOGLYPHS.get(code_point, code_point)
                if category[0] in "LMN"
                else ord(" ")
            )
        return self[code_point]


_NORMALISATION_TABLE = _NormalisationTable()


def folded_words(text: str) -> list[str]:
    """Split text into lowercase, deobfuscated words. Accents are kept as they distinguish words."""
    lowered = unicodedata.normalize("NFKC", text).lower()
    substituted = _IN_WORD.sub(
        lambda match: match[0].translate(_SUBSTITUTIONS), lowered
    )
    return substituted.translate(_NORMALISATION_TABLE).split()
