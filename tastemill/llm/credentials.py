"""Scanning texts for secrets, and for credentials that come in several parts. Only built-in functions are used.

A user name, a host or a random-looking string means little alone. Each is a weak candidate, reported only when a
complementary part lies anywhere in the same scope: a secret needs an identifier or an endpoint, and those need a
secret. A scope is a paragraph, or a ``[section]`` of a configuration file.
"""

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.expressions import let, text_or_empty, prefix_scan
from tastemill.llm.spans import matches
from tastemill.sources.scratch import materialize
from tastemill.validation import require_positive

_ASSIGNMENT = r"""["']?+\x20*+[:=]\x20*+["']?+"""
_VALUE = "[A-Za-z0-9+/_.=-]"
_SCOPE_BREAK = r"\n[\x20\t\r]*+(?=\n|\[[^\]\n]{1,80}+\]|---)"


@dataclass(frozen=True)
class PartKind:
    """A kind of part. ``pattern`` is sought in texts with one of the ``signs``; a match must then fit ``valid``."""

    name: str
    role: str
    pattern: str
    signs: tuple[str, ...] = ()
    valid: str = ""
    base: bool = False


PART_KINDS = [
    PartKind(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}++",
        signs=(":", "="),
        valid=rf"^[A-Za-z_]++{_ASSIGNMENT}{_VALUE}{{6}}",
        base=True,
    ),
    PartKind("access", "identifier", "AKIA[A-Z0-9]{16,}+", signs=("AKIA",), base=True),
    PartKind("hex", "secret", "[0-9a-f]{24,}+", base=True),
    PartKind(
        "user",
        "identifier",
        rf"(?<![A-Za-z])(?i:user(?:_?name)?|login|uid|(?:account|app|client|key)_?id){_ASSIGNMENT}[A-Za-z0-9_.@-]{{2,}}+",
        signs=(":", "="),
    ),
    PartKind(
        "password",
        "secret",
        rf"""(?<![A-Za-z])(?:(?i:pass(?:code|phrase)?|pin|pwd?){_ASSIGNMENT}"""
        rf"""|(?i:password|passwd){_ASSIGNMENT}(?!{_VALUE}{{6}}))[^\s"',;]{{3,}}+""",
        signs=(":", "="),
    ),
    PartKind(
        "userinfo", "secret", r"(?<=://)[^\s/:@]++:[^\s/@]++(?=@)", signs=("://",)
    ),
    PartKind(
        "key",
        "secret",
        r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+][A-Za-z0-9+/_-]{23,}+={0,2}+",
        valid="^(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])(?=[^0-9]*+[0-9])",
    ),
    PartKind(
        "endpoint",
        "endpoint",
        r"""(?<![A-Za-z])(?:[a-z][a-z0-9+]{1,15}+://[^\s"'<>]++"""
        rf"|(?i:endpoint|host(?:name)?|server){_ASSIGNMENT}[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++(?::[0-9]++)?+)",
        signs=(":", "="),
    ),
]
BASE_KINDS = [kind.name for kind in PART_KINDS if kind.base]


def find_secrets(docs: DataFrame, max_gap: int | None = None) -> DataFrame:
    """One row per finding in the whole ``text`` of each ``doc_id``. The secrets themselves are not copied.

    A finding has a ``kind``, a ``role``, its ``start`` and ``end`` in code points, the number of its ``scope``, and
    ``linked_roles``: the roles of the complementary parts in that scope, however far away unless ``max_gap`` names
    the most characters that may lie between them.
    Assigned secrets, access key ids and long hexadecimal strings are ``base`` findings, reported even when alone.

    A null, empty or clean text gives no rows, nor does an empty table. Repeated rows give their findings once. Rows
    that share an id, or have none, never lend parts to one another. Other columns are ignored.
    """
    if max_gap is not None:
        require_positive("max_gap", max_gap)
    found = docs.select(
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row"),
        F.inline(_extract_scoped_parts(text_or_empty("text"))),
    )
    parts = materialize(found.filter(F.col("kind").isNotNull()))
    linked = _link_in_scope(parts) if max_gap is None else _link_nearby(parts, max_gap)
    reported = linked.filter(F.col("base") | (F.size("linked_roles") > 0))
    return reported.select(
        "doc_id", "kind", "role", "start", "end", "scope", "base", "linked_roles"
    )


def _link_in_scope(parts: DataFrame) -> DataFrame:
    """Join each part to the roles present in its scope, which are one row however long or crowded the scope is."""
    place = ["row", "scope"]
    present = parts.groupBy(place).agg(F.collect_set("role").alias("roles"))
    roles = F.sort_array(F.filter("roles", _is_complementary))
    return parts.distinct().join(present, place).withColumn("linked_roles", roles)


def _link_nearby(parts: DataFrame, max_gap: int) -> DataFrame:
    """An interval join of parts with complementary parts, as an equi-join on cells of the text.

    The parts of one role that touch a cell are first merged into their hull, so a part meets at most three rows per
    cell however crowded the text is. That is exact: a gap inside a hull is shorter than a cell, and the window
    around a part is longer.
    """
    width = 2 * max_gap

    def in_cells(reach: int) -> DataFrame:
        first, last = (
            F.floor(edge / width)
            for edge in (F.col("start") - reach, F.col("end") + reach)
        )
        return parts.withColumn("cell", F.explode(F.sequence(first, last)))

    place = ["row", "scope", "cell"]
    hulls = (
        in_cells(0)
        .groupBy(*place, F.col("role").alias("other_role"))
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    near = (F.col("hull_start") <= F.col("end") + max_gap) & (
        F.col("hull_end") >= F.col("start") - max_gap
    )
    complementary = _is_complementary(F.col("other_role"))
    roles = F.sort_array(
        F.collect_set(F.when(near & complementary, F.col("other_role")))
    )
    return (
        in_cells(max_gap)
        .join(hulls, place, "left")
        .groupBy(parts.columns)
        .agg(roles.alias("linked_roles"))
    )


def _is_complementary(other_role: Column) -> Column:
    return (F.col("role") == "secret") != (other_role == "secret")


def _extract_scoped_parts(text: Column) -> Column:
    """All candidate parts and, with a null kind, the breaks between scopes; each with the number of breaks so far."""

    def numbered(marks: Column) -> Column:
        scopes = prefix_scan(
            F.transform(marks, lambda mark: mark.kind.isNull().cast("int")),
            operator.add,
        )
        return F.zip_with(
            marks, scopes, lambda mark, scope: mark.withField("scope", scope)
        )

    def with_breaks(parts: Column) -> Column:
        breaks = F.transform(
            matches(text, _SCOPE_BREAK),
            lambda match: _match_to_span(match, None, None, False),
        )
        return F.when(
            F.size(parts) > 0, let(F.sort_array(F.concat(parts, breaks)), numbered)
        )

    return let(
        F.concat(*(_extract_parts_of_kind(text, kind) for kind in PART_KINDS)),
        with_breaks,
    )


def _extract_parts_of_kind(text: Column, kind: PartKind) -> Column:
    valid = F.filter(
        matches(text, kind.pattern), lambda match: match.value.rlike(kind.valid)
    )
    parts = F.transform(
        valid, lambda match: _match_to_span(match, kind.name, kind.role, kind.base)
    )
    if not kind.signs:
        return parts
    return F.when(
        F.exists(F.lit(list(kind.signs)), lambda sign: text.contains(sign)), parts
    ).otherwise(F.array())


def _match_to_span(
    match: Column, kind: str | None, role: str | None, base: bool
) -> Column:
    return F.struct(
        match.start.alias("start"),
        match.end.alias("end"),
        F.lit(kind).cast("string").alias("kind"),
        F.lit(role).cast("string").alias("role"),
        F.lit(base).alias("base"),
    )
