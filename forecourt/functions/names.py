"""Personal name normalization that maps spelling variants to a canonical form."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, translate

# Latin transliteration of the Russian alphabet. The hard and soft signs are dropped.
_CYRILLIC_TO_LATIN = dict(
    zip(
        "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
        "a,b,v,g,d,e,e,zh,z,i,i,k,l,m,n,o,p,r,s,t,u,f,h,ts,ch,sh,shch,,i,,e,iu,ia".split(
            ","
        ),
        strict=True,
    )
)

# Maps accented Latin letters to their base letters.
_ACCENTED_TO_BASE = {
    letter: base
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}

# Latin letters that vary between transliterations, e.g. Yuri/Jurij or Maxim/Maksim.
_SPELLING_VARIANTS = {
    "j": "i",
    "w": "v",
    "x": "ks",
    "y": "i",
    "ß": "ss",
    "ø": "o",
    "ł": "l",
}

_TRANSLITERATIONS = {
    **_CYRILLIC_TO_LATIN,
    **{
        letter: _SPELLING_VARIANTS.get(base, base)
        for letter, base in _ACCENTED_TO_BASE.items()
    },
    **_SPELLING_VARIANTS,
}


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, strip non-letters and transliterate Cyrillic and accented letters."""
    normalized = regexp_replace(lower(name), r"\P{L}", "")
    for letter, spelling in _TRANSLITERATIONS.items():
        if len(spelling) != 1:
            normalized = replace(normalized, lit(letter), lit(spelling))
    char_map = {
        letter: spelling
        for letter, spelling in _TRANSLITERATIONS.items()
        if len(spelling) == 1
    }
    normalized = translate(normalized, "".join(char_map), "".join(char_map.values()))
    return replace(normalized, lit("kh"), lit("h"))
