"""Synthetic labelled findings to bootstrap a secret scanner until a team has its own training data.

Every value is randomly generated in the format of a credential or of a common false positive.
None of them is, or ever was, a working credential.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyweave.llm.secret_scan import DICTIONARY, SecretScanner
from tallyweave.scratch import create_scratch_folder

_HEX_ALPHABET = "0123456789abcdef"
_BASE32_ALPHABET = string.ascii_uppercase + "234567"
_ALPHANUMERIC_ALPHABET = string.ascii_letters + string.digits

_CREDENTIAL_NAMES = (
    "password",
    "token",
    "api_key",
    "SECRET_KEY",
    "db.passwd",
    "clientSecret",
)
_IDENTIFIER_NAMES = (
    "sha256",
    "md5",
    "commit",
    "checksum",
    "etag",
    "request_id",
    "integrity",
)
_OTHER_NAMES = (
    "name",
    "class",
    "host",
    "date",
    "size",
    "Note",
    "title",
    "phone",
    "location",
)
_ASSIGNMENT_OPERATORS = ("=", " = ", ' = "', '="', ": ", '": "')
_PROSE_FRAGMENTS = (
    " ",
    " and then ",
    ". The ",
    "\n",
    " for the ",
    ", which ",
    " of it. ",
)
_EXAMPLE_NOTES = (
    " for example ",
    " # dummy value\n",
    " is a placeholder ",
    " (sample) ",
)
_ORDINARY_PATHS = (
    "",
    "crawl",
    "src/main.py",
    "notes.txt",
    "app/.env",
    "deploy/config.yaml",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "yarn.lock",
)
_SYLLABLES = (
    "an",
    "ble",
    "ch",
    "der",
    "eau",
    "en",
    "ing",
    "ke",
    "ll",
    "ment",
    "ou",
    "th",
    "tion",
)


class _RandomSqlGenerator:
    """Builds SQL for pseudo-random values, made deterministic by hashing each row's `id`."""

    def __init__(self) -> None:
        self._salts = count()

    def number(self, low: int, high: int, position: str = "0") -> str:
        hash_sql = f"hash(xxhash64(id, {next(self._salts)}, {position}))"
        return f"({low} + pmod({hash_sql}, {high - low + 1}))"

    def either(self, *options: str) -> str:
        return f"elt({self.number(1, len(options))}, {', '.join(options)})"

    def one_of(self, choices: Sequence[str]) -> str:
        return self.several(choices, 1, 1)

    def several(
        self, choices: Sequence[str], low: int, high: int, sep: str = ""
    ) -> str:
        """Return SQL joining `low` to `high` random items or characters of `choices` with `sep`."""
        literals = ", ".join(f"'{choice}'" for choice in choices)
        item = f"element_at(array({literals}), {self.number(1, len(choices), 'i')})"
        return f"concat_ws('{sep}', transform(sequence(1, {self.number(low, high)}), i -> {item}))"


def train_default_scanner(spark: SparkSession) -> SecretScanner:
    """Train a scanner on the output of `generate_synthetic_findings`."""
    return SecretScanner.train(
        generate_synthetic_findings(spark), create_scratch_folder(spark, "forest").path
    )


def generate_synthetic_findings(
    spark: SparkSession, size: int = 4_000, first_id: int = 0
) -> DataFrame:
    """Generate `size` findings with columns `value`, `before`, `after`, `path` and `is_secret`.

    Disjoint id ranges produce different findings, so one range can be held out as a test set.
    """
    templates = _build_finding_templates(_RandomSqlGenerator())
    cases = " ".join(
        f"WHEN {index} THEN named_struct('value', {value}, 'before', {before},"
        f" 'after', {after}, 'path', {path}, 'is_secret', {is_secret})"
        for index, (is_secret, before, value, after, path) in enumerate(templates)
    )
    finding_sql = f"inline(transform(array(id % {len(templates)}), kind -> CASE kind {cases} END))"
    return spark.range(first_id, first_id + size, numPartitions=1).selectExpr(
        finding_sql
    )


def _build_finding_templates(
    gen: _RandomSqlGenerator,
) -> list[tuple[bool, str, str, str, str]]:
    """Return one template per finding type: its label, then SQL for before, value, after, path."""
    prose = gen.one_of(_PROSE_FRAGMENTS)
    example_note = gen.one_of(_EXAMPLE_NOTES)
    ordinary_path = gen.one_of(_ORDINARY_PATHS)
    sample_path = gen.one_of(_SAMPLE_PATHS)
    credential_lhs, identifier_lhs, other_lhs = (
        f"{prose} || {gen.one_of(names)} || {gen.one_of(_ASSIGNMENT_OPERATORS)}"
        for names in (_CREDENTIAL_NAMES, _IDENTIFIER_NAMES, _OTHER_NAMES)
    )
    credential_phrase = gen.one_of(
        ("Authorization: Bearer ", "the token is ", "my key ")
    )

    hexadecimal = gen.several(_HEX_ALPHABET, 12, 64)
    token = gen.several(_ALPHANUMERIC_ALPHABET, 8, 48)
    base64 = gen.several(_ALPHANUMERIC_ALPHABET + "+/", 24, 88)
    password = f"initcap({gen.several(_SYLLABLES, 2, 4)}) || {gen.several(string.digits + '!#', 2, 5)}"
    prefixed_secret = gen.either(
        f"{gen.one_of(('AKIA', 'ASIA'))} || {gen.several(_BASE32_ALPHABET, 16, 16)}",
        f"{gen.one_of(('AIza', 'eyJ', 'ghp_', 'glpat-', 'sk_live_', 'xoxb-'))} || {base64}",
        f"'-----BEGIN PRIVATE KEY-----' || repeat('\n' || {base64}, {gen.number(0, 9)})",
    )
    uuid = f"concat_ws('-', {', '.join(gen.several(_HEX_ALPHABET, n, n) for n in (8, 4, 4, 4, 12))})"
    variable_name = gen.either(
        gen.several(DICTIONARY, 1, 5, "_"),
        f"upper({gen.several(DICTIONARY, 2, 5, '_')})",
        f"replace(initcap({gen.several(DICTIONARY, 2, 5, ' ')}), ' ')",
    )
    placeholder = gen.either(
        variable_name,
        f"'$' || '{{' || {variable_name} || '}}'",
        f"{gen.several(DICTIONARY, 2, 3, '.')} || '()'",
        f"repeat({gen.one_of('x*0X')}, {gen.number(6, 40)})",
    )
    word = gen.several(_SYLLABLES, 3, 14)
    long_word = gen.either(word, f"initcap({word})", f"upper({word})")
    plain_value = gen.either(
        gen.several(string.digits, 6, 24),
        f"string(date_add('2000-01-01', {gen.number(0, 9_000)}))",
        f"'/' || {gen.several(DICTIONARY + _SYLLABLES + ('v2', '2021'), 3, 7, '/')}",
    )

    value_templates = [
        (True, credential_lhs, hexadecimal),
        (True, credential_lhs, gen.several(_HEX_ALPHABET, 8, 20)),
        (True, credential_lhs, token),
        (True, credential_lhs, password),
        (
            True,
            gen.either(credential_lhs, credential_phrase),
            gen.either(base64, hexadecimal),
        ),
        (True, gen.either(prose, prose, credential_lhs, other_lhs), prefixed_secret),
        (True, prose, prefixed_secret),
        (False, gen.either(identifier_lhs, prose), gen.either(hexadecimal, uuid)),
        (False, gen.either(identifier_lhs, other_lhs), gen.either(base64, hexadecimal)),
        (False, credential_lhs, placeholder),
        (False, gen.either(prose, other_lhs), variable_name),
        (False, gen.either(prose, prose, other_lhs, credential_phrase), long_word),
        (False, gen.either(prose, other_lhs, identifier_lhs), plain_value),
    ]
    # A random value is harmless only if both its path and surrounding text mark it as an example.
    context_templates = [
        (
            False,
            credential_lhs,
            gen.either(hexadecimal, token),
            example_note,
            sample_path,
        ),
        (
            True,
            credential_lhs,
            gen.either(hexadecimal, token),
            example_note,
            ordinary_path,
        ),
    ]
    any_path = gen.either(ordinary_path, ordinary_path, sample_path)
    return [
        (*template, prose, any_path) for template in value_templates
    ] + context_templates
