"""A dataset manifest stored as a persistent Merkle tree, implemented entirely in DataFrame operations.

Each row is a leaf. A source's leaves are sorted by id and hashed in chunks up to its subroot, and the subroots are
hashed the same way up to the root. Nodes are immutable and identified by digest. Updating a leaf creates a new version
of the tree by copying only that leaf's ancestors and sharing all unchanged nodes with the original (path copying:
Driscoll, Sarnak, Sleator and Tarjan, "Making data structures persistent", 1989).

The tree is partitioned into aligned blocks of a few levels, one row each, so no task has to hold an entire source. The
block roots of one tier are the entries of the next. Each block's path to the root is propagated down to it, so every
version is computed in its block's task and the root never becomes a bottleneck.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from fiberbooks.functions.text import ColumnOrName, as_text
from fiberbooks.llm.corpus import let
from fiberbooks.operators.joins import many_to_many_join
from fiberbooks.operators.merge import union_all
from fiberbooks.operators.ordered import OrderedGroups
from fiberbooks.sources.scratch import materialize

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A leaf is addressed by `tree` (its source, wrapped in a struct for null-safe equality) and zero-based `position`.
ADDRESS_COLUMNS = ["tree", "position"]
_BLOCK_KEY = ["tree", "block"]
_PATH_TYPE = "array<struct<left:array<string>,right:array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout with up to `fan_out` children per node. `block_levels` affects partitioning only, not digests."""

    fan_out: int = 16
    block_levels: int = 2

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a block for one level."
            )

    @property
    def block_size(self) -> int:
        """Maximum number of entries per block."""
        return self.fan_out**self.block_levels


def leaf_digest(*fields: ColumnOrName) -> Column:
    """Hash the fields, encoding each as `<byte length>:<text>` (or `-` if null) to keep boundaries unambiguous."""
    texts = map(as_text, fields)
    return _hash(
        *(
            coalesce(concat(octet_length(text), lit(":"), text), lit("-"))
            for text in texts
        )
    )


def get_sibling_digests(proof: ColumnOrName) -> Column:
    """Return all sibling digests in a proof, ordered by level and then left to right."""
    return flatten(transform(proof, lambda step: concat(step["left"], step["right"])))


def compute_root_from_proof(leaf: ColumnOrName, proof: ColumnOrName) -> Column:
    """Compute the root from a leaf and its proof. It matches the manifest root if and only if the leaf is authentic."""
    return aggregate(
        proof, leaf, lambda digest, step: _hash(step["left"], digest, step["right"])
    )


@dataclass(frozen=True)
class Manifest:
    """A materialized Merkle tree. `root` is None for an empty dataset.

    `leaves` holds each row's `doc_id`, `ADDRESS_COLUMNS` and `leaf`. `tiers` holds the blocks bottom-up, each with the
    digests of its `levels`. `crowns` holds each bottom-tier block's `subroot` and its path to the root (`above`).
    """

    root: str | None
    shape: TreeShape
    leaves: DataFrame
    tiers: Sequence[DataFrame]
    crowns: DataFrame

    def proofs(self) -> DataFrame:
        """Return `leaves` with `subroot`, `root` and an inclusion `proof` of left and right siblings per level."""
        with_paths = _with_inner_path(self.leaves, self.tiers[0], self.shape).join(
            self.crowns, _BLOCK_KEY
        )
        root = lit(self.root).cast("string").alias("root")
        return with_paths.select(
            *self.leaves.columns,
            "subroot",
            root,
            concat("inner", "above").alias("proof")
        )

    def nodes(self) -> DataFrame:
        """Return the `digest` and `children` of every internal node."""
        child_level = explode(F.slice("levels", 1, size("levels") - 1)).alias("level")
        levels = union_all([tier.select(child_level) for tier in self.tiers])
        return levels.select(
            inline(transform(_chunk_nodes(col("level"), self.shape), _build_node))
        )

    def versions(self, changes: DataFrame) -> DataFrame:
        """Create a tree version for each leaf that a row of `changes` updates from `leaf` to `new_leaf`.

        Each version differs from the original in one leaf. Its row holds the `copied` ancestors, bottom-up and with
        the schema of `nodes`, and the new root digest, `version_root`. Changes are deduplicated, and those with a null
        or unknown leaf are ignored. Duplicate dataset rows each get their own version.
        """
        distinct_changes = materialize(
            changes.select("leaf", "new_leaf").distinct()
        ).dropna()
        changed_leaves = _with_inner_path(
            many_to_many_join(self.leaves, distinct_changes, ["leaf"]),
            self.tiers[0],
            self.shape,
        )
        with_lower_path = changed_leaves.withColumn(
            "lower", _copy_path(col("new_leaf"), "inner")
        )
        upper_path = _copy_path(_top_digest("lower"), "above")
        versioned = with_lower_path.join(self.crowns, _BLOCK_KEY).withColumn(
            "copied", concat("lower", upper_path)
        )
        return versioned.select(
            *self.leaves.columns,
            "new_leaf",
            "copied",
            _top_digest("copied").alias("version_root")
        )

    def verify(self, changes: DataFrame) -> DataFrame:
        """Verify each row against the root after applying `changes`, returning one result per row or version.

        `folded_root` is the version root for a changed leaf, and is otherwise computed from the proof. `leaf`,
        `subroot`, `root` and `proof_sha256` (the hash of the sibling digests) refer to the original tree.
        """
        output_columns = [
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof_sha256",
            "folded_root",
        ]
        digests = {
            "proof_sha256": _hash(get_sibling_digests("proof")),
            "folded_root": compute_root_from_proof("leaf", "proof"),
        }
        proofs = (
            self.proofs().withColumns(digests).select(*ADDRESS_COLUMNS, *output_columns)
        )
        with_versions = proofs.join(
            self.versions(changes).select(*ADDRESS_COLUMNS, "version_root"),
            ADDRESS_COLUMNS,
            "left",
        )
        with_roots = with_versions.withColumn(
            "folded_root", coalesce("version_root", "folded_root")
        )
        return with_roots.select(
            *output_columns, (col("folded_root") == col("root")).alias("verified")
        )


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = FIELDS, shape: TreeShape = TreeShape()
) -> Manifest:
    """Build a Merkle tree by hashing each row's `fields`, which may be of any length. Other columns are ignored.

    Nulls and empty strings hash differently. Sources are sorted in byte order, nulls first. Within a source, rows are
    sorted by id (nulls first), then by leaf digest; duplicate rows each get a leaf. A trailing single-node chunk is
    hashed like any other, but a tree with only one leaf or subroot uses that digest as its root. Only digests are
    shuffled.
    """
    hashed = docs.select(
        "doc_id", struct(as_text("source").alias("source")), leaf_digest(*fields)
    )
    leaves = _assign_positions(
        hashed.toDF("doc_id", "tree", "leaf"), ["doc_id", "leaf"]
    )
    lower_tiers = _build_tiers(leaves.withColumnRenamed("leaf", "digest"), shape)
    subroots = lower_tiers[-1].select(
        col("tree").alias("source"), lit(0).alias("tree"), _block_root().alias("digest")
    )
    subroots = _assign_positions(subroots, ["source"])
    upper_tiers = _build_tiers(subroots, shape)

    root_path = upper_tiers[-1].select(
        *_BLOCK_KEY, array().cast(_PATH_TYPE).alias("above")
    )
    sources = _with_path(
        subroots,
        upper_tiers[0],
        _propagate_paths_down(upper_tiers, root_path, shape),
        shape,
    )
    subroot_paths = sources.select("source", lit(0), "digest", "above").toDF(
        *_BLOCK_KEY, "subroot", "above"
    )
    block_paths = materialize(_propagate_paths_down(lower_tiers, subroot_paths, shape))
    root_row = upper_tiers[-1].select(_block_root()).first()
    return Manifest(
        root_row and root_row[0],
        shape,
        leaves,
        [*lower_tiers, *upper_tiers],
        block_paths,
    )


def _assign_positions(entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign zero-based positions per tree. A materialized row id breaks ties so duplicates can span partitions."""
    with_row_ids = materialize(entries.withColumn("row", monotonically_increasing_id()))
    numbered = OrderedGroups(with_row_ids, ["tree"], [*order_by, "row"]).numbered(
        "number"
    )
    return materialize(
        numbered.select(*entries.columns, (col("number") - 1).alias("position"))
    )


def _build_tiers(entries: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build tiers of blocks from rows of `ADDRESS_COLUMNS` and `digest` until the top tier has one block per tree."""

    def add_level(levels: Column, _: Column) -> Column:
        top_level = element_at(levels, -1)
        # Block 0 is full whenever later blocks exist, so a single node in block 0 must be the root of the tree.
        needs_parent = (size(top_level) > 1) | (col("block") > 0)
        parents = transform(_chunk_nodes(top_level, shape), lambda chunk: _hash(chunk))
        return when(needs_parent, array_append(levels, parents)).otherwise(levels)

    digests = sort_array(collect_list(struct("position", "digest")))["digest"]
    levels = aggregate(
        array_repeat(lit(0), shape.block_levels), col("levels"), add_level
    )
    tiers = []
    while not tiers or not tiers[-1].filter(col("block") > 0).isEmpty():
        blocks = entries.groupBy(
            "tree", _quotient(col("position"), shape.block_size).alias("block")
        )
        base_level = blocks.agg(
            array(digests).cast("array<array<string>>").alias("levels")
        )
        tiers.append(materialize(base_level.withColumn("levels", levels)))
        entries = tiers[-1].select(
            "tree", col("block").alias("position"), _block_root().alias("digest")
        )
    return tiers


def _propagate_paths_down(
    tiers: Sequence[DataFrame], block_paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate paths to the root (`above`) from the top-tier blocks down to the bottom-tier blocks."""
    for child_tier, parent_tier in reversed(list(zip(tiers, tiers[1:]))):
        entries = _with_path(
            child_tier.select(*_BLOCK_KEY).toDF(*ADDRESS_COLUMNS),
            parent_tier,
            block_paths,
            shape,
        )
        block_paths = entries.withColumn("block", col("position")).select(
            block_paths.columns
        )
    return block_paths


def _with_path(
    entries: DataFrame, tier: DataFrame, block_paths: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add the full path to the root (`above`) for each entry of a tier."""
    return (
        _with_inner_path(entries, tier, shape)
        .join(block_paths, _BLOCK_KEY)
        .withColumn("above", concat("inner", "above"))
    )


def _with_inner_path(
    entries: DataFrame, tier: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add each entry's `block` and its `inner` path to the root of that block."""

    def get_siblings(nodes: Column, level: Column) -> Column:
        index = _quotient(
            col("position") % shape.block_size,
            F.pow(shape.fan_out, level).cast("bigint"),
        )
        slot = index % shape.fan_out
        left = F.slice(nodes, index - slot + 1, slot)
        right = F.slice(nodes, index + 2, shape.fan_out - 1 - slot)
        return struct(left.alias("left"), right.alias("right"))

    joined = entries.withColumn(
        "block", _quotient(col("position"), shape.block_size)
    ).join(tier, _BLOCK_KEY)
    return joined.withColumn(
        "inner", transform(F.slice("levels", 1, size("levels") - 1), get_siblings)
    ).drop("levels")


def _copy_path(digest: Column, path: str) -> Column:
    """Rebuild a changed node's ancestors bottom-up, replacing one child per level and reusing its siblings."""

    def copy_parent(copies: Column, step: Column) -> Column:
        children = concat(
            step["left"], array(element_at(copies, -1)["digest"]), step["right"]
        )
        return array_append(copies, let(children, _build_node))

    initial = array(struct(digest, array())).cast(
        "array<struct<digest:string,children:array<string>>>"
    )
    return F.slice(aggregate(path, initial, copy_parent), 2, size(path))


def _top_digest(copies: str) -> Column:
    return coalesce(try_element_at(copies, lit(-1))["digest"], "new_leaf")


def _block_root() -> Column:
    return element_at("levels", -1)[0]


def _chunk_nodes(nodes: Column, shape: TreeShape) -> Column:
    starts = sequence(lit(1), size(nodes), lit(shape.fan_out))
    return transform(starts, lambda start: F.slice(nodes, start, shape.fan_out))


def _build_node(children: Column) -> Column:
    return struct(_hash(children).alias("digest"), children.alias("children"))


def _hash(*parts: Column) -> Column:
    """Return the SHA-256 hex digest of the concatenated strings and string arrays."""
    return sha2(concat_ws("", *parts), 256)


def _quotient(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
