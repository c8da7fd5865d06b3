"""Column names, types and constraints of the data model.

A *record* is one row of an extract. A *measurement* is one measure for a municipality, crop and year, and may
appear in multiple records. A *cell* holds the four measurements of one harvest, and becomes a *fact* once its
municipality, crop and year are replaced by surrogate keys. Null always means unknown, never zero.
"""

from dataclasses import dataclass

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(28,2)"
MAX_NAME_LENGTH = 120

PLANTED_AREA = "area_plantada_ha"
HARVESTED_AREA = "area_colhida_ha"
TONNES = "quantidade_t"
PRODUCTION_VALUE = "valor_producao_mil_reais"
LOST_AREA = "perda_area_ha"
AREA_FLAG = "flag_area_inconsistente"
MEASURES = (PLANTED_AREA, HARVESTED_AREA, TONNES, PRODUCTION_VALUE)
FACT_VALUES = (*MEASURES, LOST_AREA, AREA_FLAG)

# Report column name for the sum of each measure.
TOTAL_NAMES = {
    TONNES: "producao_t",
    PLANTED_AREA: "plantada_ha",
    HARVESTED_AREA: "colhida_ha",
    PRODUCTION_VALUE: "valor_mil_reais",
}

RECORD_KEY = ("src_file", "src_pos")
RECORD_FIELDS = ("cod_local", "nome_local", "variavel", "ano", "produto", "v")
SLICE_KEY = ("ano", "produto")
CELL_KEY = ("cod_local", *SLICE_KEY)
# Data is downloaded per year and crop, so stored cells are sorted by those columns first.
CELL_ORDER = (*SLICE_KEY, "cod_local")
MEASUREMENT_KEY = (*CELL_KEY, "campo")
FACT_KEY = ("sk_municipio", "sk_produto", "sk_tempo")
SERIES_KEY = ("cod_municipio", "produto")
HARVEST_KEY = (*SERIES_KEY, "ano")


@dataclass(frozen=True)
class Field:
    """A column of a star schema table. ``width`` is the maximum string length in code points."""

    name: str
    type: str
    required: bool = False
    width: int | None = None


@dataclass(frozen=True)
class Table:
    """A star schema table with its primary key and the dimensions referenced by its foreign keys."""

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    parents: tuple["Table", ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def text_ddl(self) -> str:
        """The DDL schema of the corresponding staging table, in which every column is a string."""
        return ", ".join(f"{name} string" for name in self.columns)


DIM_PLACE = Table(
    "dim_municipio",
    key=("sk_municipio",),
    fields=(
        Field("sk_municipio", "bigint", required=True),
        Field("cod_municipio", "bigint", required=True),
        Field("municipio", "string", required=True, width=MAX_NAME_LENGTH),
        Field("uf", "string", required=True, width=2),
        Field("regiao", "string", width=20),
    ),
)
DIM_CROP = Table(
    "dim_produto",
    key=("sk_produto",),
    fields=(
        Field("sk_produto", "bigint", required=True),
        Field("produto", "string", required=True, width=80),
        Field("grupo", "string", required=True, width=40),
    ),
)
DIM_YEAR = Table(
    "dim_tempo",
    key=("sk_tempo",),
    fields=(
        Field("sk_tempo", "bigint", required=True),
        Field("ano", "int", required=True),
        Field("decada", "int", required=True),
        Field("data_referencia", "date"),
    ),
)
DIMENSIONS = (DIM_PLACE, DIM_CROP, DIM_YEAR)
FACT_PRODUCTION = Table(
    "fato_producao",
    key=FACT_KEY,
    fields=(
        *(Field(name, "bigint", required=True) for name in FACT_KEY),
        *(Field(name, AMOUNT_TYPE) for name in (*MEASURES, LOST_AREA)),
        Field(AREA_FLAG, "boolean"),
    ),
    parents=DIMENSIONS,
)
STAR_TABLES = (*DIMENSIONS, FACT_PRODUCTION)
