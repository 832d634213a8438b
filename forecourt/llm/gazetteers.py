"""Gazetteers (named word lists) that give labelers constant-time lookups without a join."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, lower, split, substring

# Role-based mailboxes, common top-level domains, reserved IP ranges, card issuer prefixes,
# country calling codes, IBAN countries, common given and family names, and words that are often
# capitalized but are not part of a name.
_BUILT_IN = {
    "mailboxes": "abuse admin contact info no-reply noreply postmaster sales support webmaster",
    "domains": "au br ca ch cn com de edu es eu fr gov in io it jp net nl org pl ru uk us",
    "reserved_networks": "0. 10. 127. 169.254. 192.168. 255.",
    "card_issuers": "22 23 24 25 26 27 34 35 36 37 4 51 52 53 54 55 6011 62 65",
    "calling_codes": "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 55 61 81 82 86 90 91",
    "iban_countries": "AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE",
    "given_names": (
        "Alice Anna Barbara Carlos Carmen Daniel David Elizabeth Emily Emma Hans James Jean "
        "Jennifer John José Juan Julia Klaus Laura Linda Lucas Luis Maria Marie Mary Michael "
        "Mohammed Olga Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan Thomas Ursula "
        "William Wolfgang"
    ),
    "family_names": (
        "Dubois Fernández García González Ivanov Johnson Jones Kowalski Kumar López Martínez "
        "Müller Nguyen Rodríguez Rossi Schmidt Schneider Silva Singh Smith Tanaka Williams"
    ),
    "common_words": (
        "A All An And As At Best But By Customer Dear For From He Hello Her Hi His If In It Madam "
        "My Name No Of On Our Patient Please Regards She Signed Sir Thank Thanks That The Their "
        "They This To We When With You Your"
    ),
}


def _default_gazetteers() -> dict[str, frozenset[str]]:
    return {
        name: frozenset(entries.lower().split()) for name, entries in _BUILT_IN.items()
    }


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase word lists keyed by name. The built-in lists are short and meant to be extended."""

    lists: Mapping[str, frozenset[str]] = field(default_factory=_default_gazetteers)

    def extended(
        self, entries_df: DataFrame, max_entries: int = 1_000_000
    ) -> "Gazetteers":
        """Return a copy with the words of each ``entry`` in ``entries_df`` added to its ``list``.

        Rows with nulls are ignored. The lists are embedded in the query plan, so more than
        ``max_entries`` distinct entries raises ``ValueError``, as does an unknown list name.
        """
        rows = (
            entries_df.select("list", "entry")
            .dropna()
            .distinct()
            .limit(max_entries + 1)
            .collect()
        )
        if len(rows) > max_entries:
            raise ValueError(f"The table has more than {max_entries} entries.")
        if unknown := {name for name, _ in rows} - self.lists.keys():
            raise ValueError(f"There are no lists named {sorted(unknown)}.")
        lists = {name: set(entries) for name, entries in self.lists.items()}
        for name, entry in rows:
            lists[name].update(entry.lower().split())
        return Gazetteers({name: frozenset(entries) for name, entries in lists.items()})

    def has(self, name: str, word: Column) -> Column:
        """Check whether the list contains ``word``, ignoring case. Scans one small hash bucket."""
        buckets = [""] * (len(self.lists[name]) // 4 + 1)
        for entry in sorted(self.lists[name]):
            buckets[crc32(entry.encode()) % len(buckets)] += f"<{entry}>"
        bucket = split(lit(" ".join(buckets)), " ")[F.crc32(lower(word)) % len(buckets)]
        return bucket.contains(concat(lit("<"), lower(word), lit(">")))

    def has_prefix(self, name: str, text: Column) -> Column:
        lengths = sorted({len(entry) for entry in self.lists[name]})
        return reduce(
            or_, (self.has(name, substring(text, 1, length)) for length in lengths)
        )
