"""The record contract: typed fields with defaults, and validation of raw JSON.

A contract is a flat list of fields (name, type, default).  A field without a
default is required.  Raw records are JSON text; judging them is a column
expression over the whole DataFrame, so tables and streams are validated by
the same plan and no record passes through Python.

Reject reasons, the first that applies:

* ``malformed`` - the text is not a JSON object (bad or truncated JSON, a bare
  string, an array);
* ``missing_required`` - a required field is absent;
* ``null_field`` - a contract field is JSON ``null``;
* ``not_a_float`` - a float field is neither a JSON number nor numeric text
  (``''`` fails).

Valid records keep contract fields only, in contract order; absent fields take
their defaults, floats become the nearest 32-bit value, strings stay byte for
byte and a nested object becomes compact JSON text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DoubleType, FloatType, IntegerType,
                               StringType, StructField, StructType)

REASON_MALFORMED = "malformed"
REASON_MISSING = "missing_required"
REASON_NULL = "null_field"
REASON_NOT_FLOAT = "not_a_float"
REASON_MALFORMED_PAGE = "malformed_page"

# Numeric text accepted for a float field: an optionally signed decimal with an
# optional exponent, surrounding spaces allowed.
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "float": FloatType(),
    "double": DoubleType(),
    "int": IntegerType(),
}


@dataclass(frozen=True)
class ContractField:
    name: str
    type: str
    default: str | None

    @property
    def spark_type(self) -> DataType:
        return _TYPES[self.type]

    @property
    def required(self) -> bool:
        return self.default is None

    @property
    def numeric(self) -> bool:
        return self.type in ("float", "double", "int")

    def default_column(self) -> Column:
        if self.default is None:
            return F.lit(None).cast(self.spark_type)
        return F.lit(self.default).cast(self.spark_type)


@dataclass(frozen=True)
class Contract:
    version: int
    fields: tuple[ContractField, ...]

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def schema(self) -> StructType:
        """Typed schema of valid records; no field is nullable in the contract."""
        return StructType([StructField(f.name, f.spark_type, True) for f in self.fields])

    @property
    def text_schema(self) -> StructType:
        """Every field as text: numbers keep their text, objects become JSON."""
        return StructType([StructField(f.name, StringType(), True) for f in self.fields])

    def field(self, name: str) -> ContractField:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def without(self, *names: str) -> "Contract":
        return Contract(self.version, tuple(f for f in self.fields if f.name not in names))


def load_contract(contract_fields: DataFrame, version: int) -> Contract:
    """Read one version of the contract from a ``contract_fields`` table.

    The table holds (contract_version, position, field_name, field_type,
    default_value); copies of a row are harmless.  Only the chosen version's
    rows, a schema's worth, reach the driver.
    """
    rows = (contract_fields
            .where(F.col("contract_version") == version)
            .select("position", "field_name", "field_type", "default_value")
            .dropDuplicates(["position"])
            .orderBy("position")
            .collect())
    if not rows:
        raise ValueError(f"contract version {version} has no fields")
    fields = tuple(ContractField(r.field_name, r.field_type, r.default_value) for r in rows)
    return Contract(version, fields)


#: A text is parsed as the first of two objects, so that whatever follows its own object shows.
PARSED_TYPE = "array<map<string,string>>"
_END = ',{"__end":"1"}]'


def _parse(raw: Column) -> Column:
    """The objects in ``raw`` and one end mark; NULL when it isn't JSON."""
    return F.from_json(F.concat(F.lit("["), raw, F.lit(_END)), PARSED_TYPE, {"allowSingleQuotes": "false"})


def _members(parsed: Column) -> Column:
    """A map of member name to text from :func:`_parse`; NULL unless there was exactly one object."""
    ended = F.map_contains_key(F.get(parsed, F.lit(1)), "__end")
    return F.when((F.size(parsed) == 2) & ended, F.get(parsed, F.lit(0)))


def is_json_object(raw: Column) -> Column:
    """True when the text is one JSON object; NULL text is not an object."""
    return _members(_parse(raw)).isNotNull()


def _reason(members: Column, text: dict[str, Column], value: dict[str, Column], contract: Contract) -> Column:
    """Why a record is rejected, from its map of members, and the text and typed value of each field."""
    missing, not_number = F.lit(False), F.lit(False)
    # One expression for all fields, which keeps the generated code short.
    explicit_null = F.exists(F.array(*[F.lit(n) for n in contract.names]), lambda name: (
        F.try_element_at(members, name).isNull() & F.map_contains_key(members, name)))
    for f in contract.fields:
        if f.required:
            missing = missing | ~F.map_contains_key(members, f.name)
        if f.numeric:
            bad = text[f.name].isNotNull() & (value[f.name].isNull() | ~text[f.name].rlike(NUMERIC_TEXT))
            not_number = not_number | bad
    return (F.when(members.isNull(), F.lit(REASON_MALFORMED))
            .when(missing, F.lit(REASON_MISSING))
            .when(explicit_null, F.lit(REASON_NULL))
            .when(not_number, F.lit(REASON_NOT_FLOAT)))


def _texts(members: Column, contract: Contract) -> dict[str, Column]:
    """The text of each field: numbers keep theirs, objects become compact JSON, JSON null is NULL."""
    return {f.name: F.try_element_at(members, F.lit(f.name)) for f in contract.fields}


def _values(text: dict[str, Column], contract: Contract) -> dict[str, Column]:
    return {f.name: coerce_value(text[f.name], f) for f in contract.fields}


def _record(value: dict[str, Column], contract: Contract) -> Column:
    return F.struct(*[fill_default(value[f.name], f).alias(f.name) for f in contract.fields])


def judge(raw: Column, contract: Contract) -> tuple[Column, Column]:
    """Return (reason, record) columns for raw JSON text, as plain expressions.

    ``reason`` is NULL for a valid record; ``record`` is the typed struct of
    contract fields with defaults applied, meaningful only when valid.  Prefer
    :func:`judge_frame` on DataFrames: it parses each text exactly once.
    """
    members = _members(_parse(raw))
    text = _texts(members, contract)
    value = _values(text, contract)
    return _reason(members, text, value, contract), _record(value, contract)


def judge_frame(df: DataFrame, raw_col: str, contract: Contract) -> DataFrame:
    """``df`` with ``reason`` and ``record`` columns added (see :func:`judge`).

    Each text is parsed once, into a map of its members; every check reads
    that map.  The parse and the map are produced by generators (``inline`` of a
    one-element array) rather than projections: the optimizer may not push a
    later filter on ``reason`` below a generator it depends on, which would
    otherwise copy the parse into every reference.

    The text and the typed value of each field are columns of their own.  Within
    one expression every check would look them up again, and the code generated
    for it would be too long for the JVM to compile.
    """
    def once(column: Column, name: str) -> Column:
        return F.inline(F.array(F.struct(column.alias(name))))

    parsed = (df.select("*", once(_parse(F.col(raw_col)), "__parsed"))
              .select("*", once(_members(F.col("__parsed")), "__members")))

    def columns(prefix: str) -> dict[str, Column]:
        return {f.name: F.col(f"`{prefix}{f.name}`") for f in contract.fields}

    members, text, value = F.col("__members"), columns("__text_"), columns("__value_")
    typed = (parsed.withColumns({f"__text_{n}": c for n, c in _texts(members, contract).items()})
             .withColumns({f"__value_{n}": c for n, c in _values(text, contract).items()}))
    judged = typed.withColumns({"reason": _reason(members, text, value, contract), "record": _record(value, contract)})
    return judged.drop("__parsed", "__members", *[f"__{kind}_{n}" for kind in ("text", "value") for n in contract.names])


def split_records(df: DataFrame, raw_col: str, contract: Contract,
                  keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split raw records into (valid, rejects).

    ``valid`` has the ``keep`` columns followed by the contract fields in
    order; ``rejects`` has the ``keep`` columns, ``reason`` and the raw text.
    Both come from one judged plan, so valid plus rejected equals the input.
    """
    keep = keep or []
    judged = judge_frame(df.select(*keep, raw_col), raw_col, contract)
    valid = judged.where(F.col("reason").isNull()).select(
        *keep, *[F.col("record")[n].alias(n) for n in contract.names])
    rejects = judged.where(F.col("reason").isNotNull()).select(*keep, "reason", raw_col)
    return valid, rejects


def coerce_value(text: Column, field: ContractField) -> Column:
    """A field's text converted to its type ('42.7' is a valid float); NULL
    when it does not convert."""
    return text.try_cast(field.spark_type) if field.numeric else text


def fill_default(value: Column, field: ContractField) -> Column:
    """The field's declared default in place of an absent value."""
    return F.coalesce(value, field.default_column())


def project_contract(df: DataFrame, raw_col: str, contract: Contract) -> DataFrame:
    """The contract's fields of raw JSON records as text columns, in contract
    order; members outside the contract are dropped."""
    parsed = F.from_json(F.col(raw_col), contract.text_schema)
    return df.select(*[parsed[n].alias(n) for n in contract.names])


def coerce_types(df: DataFrame, contract: Contract) -> DataFrame:
    """Text columns of :func:`project_contract` converted to the contract's types."""
    return df.select(*[coerce_value(F.col(f.name), f).alias(f.name) for f in contract.fields])


def fill_defaults(df: DataFrame, contract: Contract) -> DataFrame:
    """Absent (NULL) values replaced by each field's declared default."""
    return df.select(*[fill_default(F.col(f.name), f).alias(f.name) for f in contract.fields])


def conform(df: DataFrame, contract: Contract) -> DataFrame:
    """Select the contract's columns in order and cast them to its types."""
    return df.select(*[F.col(f.name).cast(f.spark_type).alias(f.name) for f in contract.fields])
