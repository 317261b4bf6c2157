"""Labels, key columns and the schema catalog of a property graph.

A graph is held as one flat table per label. A tag (vertex label) table has
the key column ``_vertexId`` followed by its properties; an edge table has the
key columns ``_srcId``, ``_dstId`` and ``_rank`` followed by its properties.
On disk a graph is a folder holding one dataset per label, named
``<kind>__<space>__<label>``.

The catalog (``label_schema``) is a small table of column definitions, one
row per column of every label. It is metadata, so it is read to the driver
and turned into ``StructType`` objects; label rows never are.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from graphcrate.functions.ordering import col

TAG = "tag"
EDGE = "edge"
KINDS = (TAG, EDGE)

VERTEX_ID = "_vertexId"
SRC_ID = "_srcId"
DST_ID = "_dstId"
RANK = "_rank"

KEY_COLUMNS = {TAG: (VERTEX_ID,), EDGE: (SRC_ID, DST_ID, RANK)}
ALL_KEY_NAMES = frozenset((VERTEX_ID, SRC_ID, DST_ID, RANK))

# Column holding the reason a record was refused, in reject tables.
REASON = "reason"
# The same while records still carry their label's columns, one of which may be
# named "reason".
REASON_TMP = "__reason"


@dataclass(frozen=True, order=True)
class LabelRef:
    """One label of one space: a tag or an edge type."""

    space: str
    kind: str
    label: str

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"kind must be 'tag' or 'edge', got {self.kind!r}")

    @property
    def dir_name(self) -> str:
        """Folder name of this label in a graph or dump: ``<kind>__<space>__<label>``."""
        return f"{self.kind}__{self.space}__{self.label}"

    @property
    def keys(self) -> tuple[str, ...]:
        return KEY_COLUMNS[self.kind]

    @staticmethod
    def parse_dir_name(name: str) -> LabelRef | None:
        """Inverse of ``dir_name``; ``None`` when the name does not split into three parts."""
        parts = name.split("__")
        if len(parts) != 3 or not all(parts) or parts[0] not in KINDS:
            return None
        return LabelRef(parts[1], parts[0], parts[2])

    def __str__(self) -> str:
        return f"{self.space}.{self.label}"


def load_order(labels: Iterable[LabelRef]) -> list[LabelRef]:
    """Order labels as every job moves them: by space, tags before edges, then by name."""
    return sorted(set(labels), key=lambda r: (r.space, KINDS.index(r.kind), r.label))


def type_from_name(name: str) -> T.DataType:
    """Spark SQL type name (``tinyint``, ``decimal(18,2)``, ``timestamp_ntz`` ...) to a DataType."""
    return T._parse_datatype_string(name)


def type_name(dt: T.DataType) -> str:
    """Lower-case Spark SQL type name of a DataType, as stored in the catalog."""
    return dt.simpleString().lower()


def check_columns(ref: LabelRef, schema: T.StructType) -> None:
    """Refuse schemas that a label table cannot hold.

    Keys must come first and be exactly the kind's key columns; no property
    may be named like a key column; no two names may differ only in case
    (Parquet refuses such tables).
    """
    names = schema.fieldNames()
    keys = list(ref.keys)
    if names[: len(keys)] != keys:
        raise ValueError(f"{ref}: key columns {keys} must come first, got {names}")
    props = names[len(keys):]
    clash = [n for n in props if n in ALL_KEY_NAMES]
    if clash:
        raise ValueError(f"{ref}: properties named like key columns: {clash}")
    lowered: dict[str, str] = {}
    for n in names:
        if n.lower() in lowered:
            raise ValueError(f"{ref}: columns {lowered[n.lower()]!r} and {n!r} differ only in case")
        lowered[n.lower()] = n


class Catalog(Mapping):
    """Typed schema of every label: a read-only mapping ``LabelRef -> StructType``."""

    def __init__(self, schemas: Mapping[LabelRef, T.StructType]):
        self._schemas = {ref: schemas[ref] for ref in load_order(schemas)}
        for ref, schema in self._schemas.items():
            check_columns(ref, schema)

    def __getitem__(self, ref: LabelRef) -> T.StructType:
        return self._schemas[ref]

    def __iter__(self):
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)

    def find(self, space: str, kind: str, label: str) -> T.StructType | None:
        return self._schemas.get(LabelRef(space, kind, label))

    @staticmethod
    def from_table(label_schema: DataFrame) -> Catalog:
        """Build from a ``label_schema`` table (space, kind, label, position, column_name, data_type, is_key)."""
        rows = (
            label_schema.select("space", "kind", "label", "position", "column_name", "data_type")
            .distinct()
            .collect()
        )
        by_label: dict[LabelRef, list] = {}
        for r in rows:
            by_label.setdefault(LabelRef(r.space, r.kind, r.label), []).append(r)
        schemas = {}
        for ref, cols in by_label.items():
            cols.sort(key=lambda r: r.position)
            positions = [c.position for c in cols]
            if positions != list(range(len(cols))):
                raise ValueError(f"{ref}: column positions must be 0..n-1, got {positions}")
            schemas[ref] = T.StructType(
                [T.StructField(c.column_name, type_from_name(c.data_type), True) for c in cols]
            )
        return Catalog(schemas)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """The catalog as a ``label_schema`` table, one row per column."""
        rows = [
            (ref.space, ref.kind, ref.label, pos, f.name, type_name(f.dataType), f.name in ref.keys)
            for ref, schema in self._schemas.items()
            for pos, f in enumerate(schema.fields)
        ]
        return spark.createDataFrame(rows, CATALOG_SCHEMA)


CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("space", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_key", T.BooleanType()),
    ]
)


class Graph(Mapping):
    """A property graph: a read-only mapping ``LabelRef -> DataFrame`` plus its catalog.

    Labels in the catalog without a table are empty labels; ``table`` returns
    an empty DataFrame of the catalog schema for them.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[LabelRef, DataFrame], catalog: Catalog | None = None):
        self.spark = spark
        self._tables = dict(tables)
        if catalog is None:
            catalog = Catalog({ref: df.schema for ref, df in self._tables.items()})
        self.catalog = catalog

    def __getitem__(self, ref: LabelRef) -> DataFrame:
        return self._tables[ref]

    def __iter__(self):
        return iter(load_order(self._tables))

    def __len__(self) -> int:
        return len(self._tables)

    def labels(self) -> list[LabelRef]:
        """Every label of the graph, with or without a table, in load order."""
        return load_order(list(self.catalog) + list(self._tables))

    def schema(self, ref: LabelRef) -> T.StructType:
        if ref in self._tables:
            return self._tables[ref].schema
        return self.catalog[ref]

    def table(self, ref: LabelRef) -> DataFrame:
        """The label's rows; an empty typed DataFrame when the label has no table."""
        if ref in self._tables:
            return self._tables[ref]
        return self.spark.createDataFrame([], self.catalog[ref])

    def ordered(self, ref: LabelRef) -> DataFrame:
        """The label's rows: columns in catalog order, then those the catalog doesn't name.

        Fails if the table lacks a column that the catalog names.
        """
        df = self.table(ref)
        names = self.catalog[ref].fieldNames() if ref in self.catalog else []
        return df.select(*[col(n) for n in [*names, *(c for c in df.columns if c not in names)]])

    def with_table(self, ref: LabelRef, df: DataFrame) -> Graph:
        tables = dict(self._tables)
        tables[ref] = df
        return Graph(self.spark, tables, self.catalog)
