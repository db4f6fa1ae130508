"""Column expressions for parsing URLs and matching them against allow and block rules."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from buycast.functions.sql_text import string_array_literal
from buycast.llm.expressions import let

ALLOW, BLOCK = "allow", "block"

# Common multi-label public suffixes. Every top-level domain also counts as a suffix.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "gov.uk",
    "org.uk",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_LAST_DOT = r"^.*@|\.?(:\d*)?$"
_IP_ADDRESS = r"^(\[.*\]|[\d.]+)$"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def url_host(url: Column) -> Column:
    """Extract the host: the text between the first ``://`` and the next ``/``, ``?`` or ``#``.

    Only ASCII letters are lowercased. Returns an empty string if there is no host.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``, or an empty string if there is no host."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def normalise_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot, none of which identify a different site."""
    return regexp_replace(host, _USER_PORT_OR_LAST_DOT, "")


def domain_and_suffix(
    host: Column, compound_suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return a host's registered domain and public suffix.

    An IP address is treated as a domain with an empty suffix.
    """
    n_labels = lit(1)
    for length in sorted({suffix.count(".") + 1 for suffix in compound_suffixes}):
        is_compound = substring_index(host, ".", -length).isin(list(compound_suffixes))
        n_labels = when(is_compound, length).otherwise(n_labels)
    is_ip_address = host.rlike(_IP_ADDRESS)

    def last_labels(count: Column) -> Column:
        return call_function("substring_index", host, lit("."), -count)

    domain = when(is_ip_address, host).otherwise(last_labels(n_labels + 1))
    return domain, when(is_ip_address, "").otherwise(last_labels(n_labels))


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block rules win ties."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )
    rule_array = arrays_zip(
        string_array_literal(rule.host + rule.path for rule in sorted_rules).alias(
            "name"
        ),
        string_array_literal(rule.verdict for rule in sorted_rules).alias("verdict"),
        string_array_literal(f".{rule.host}" for rule in sorted_rules).alias("ending"),
        string_array_literal(rule.path for rule in sorted_rules).alias("path"),
    )

    def find_first_match(url: Column) -> Column:
        def matches(rule: Column) -> Column:
            return url["host"].endswith(rule["ending"]) & url["path"].startswith(
                rule["path"]
            )

        return get(F.filter(rule_array, matches), 0)

    return let(
        struct(concat(lit("."), host).alias("host"), path.alias("path")),
        find_first_match,
    )
