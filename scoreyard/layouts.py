"""Record layouts for the CSV feeds and message topics.

Each field has a source name, used by producers and saved models, and a table column name. Parsing
maps source names to column names, and publishing maps them back.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A CSV or JSON field, with its Spark type and table column name."""

    name: str
    type: str
    column: str


@dataclass(frozen=True)
class Layout:
    """The ordered fields of a record, and which of them are numeric or text model inputs."""

    fields: tuple[Field, ...]
    features: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()

    @property
    def columns(self) -> dict[str, str]:
        """The mapping from field name to table column name."""
        return {field.name: field.column for field in self.fields}

    @property
    def feature_columns(self) -> list[str]:
        """The feature column names, in feature order."""
        return [self.columns[name] for name in self.features]

    def features_and(self, *names: str) -> Layout:
        """Prune a JSON layout to its features and `names`, so that parsing skips other fields."""
        selected = {*self.features, *names}
        if unknown := selected - self.columns.keys():
            raise KeyError(f"the layout has no field {sorted(unknown)}")
        return Layout(
            tuple(field for field in self.fields if field.name in selected),
            self.features,
        )


def numeric_layout(*columns: str) -> Layout:
    """Build a layout whose features are the given numeric columns."""
    return Layout(tuple(Field(name, "double", name) for name in columns), columns)


# Source field name to table column name, where the two differ.
_COLUMN_RENAMES = {
    "Date": "date_text",
    "Energy_restante": "energy_restante",
    "Energy_consomme": "energy_consomme",
    "id": "sample_id",
    "size": "cell_size",
    "nNuc": "nnuc",
    "class": "class_code",
    "dateNaiss": "birth_date",
    "user": "doctor",
    "_id": "review_key",
    "reviewText": "review_text",
}


def _make_fields(spark_type: str, *names: str) -> tuple[Field, ...]:
    return tuple(
        Field(name, spark_type, _COLUMN_RENAMES.get(name, name)) for name in names
    )


# The nine tissue sample measurements, in the feature order that the diagnosis models expect.
MEASURES = (
    "thickness",
    "size",
    "shape",
    "madh",
    "epsize",
    "bnuc",
    "bchrom",
    "nNuc",
    "mit",
)

TRIP = Layout(
    _make_fields("timestamp", "dt")
    + _make_fields("double", "lat", "lon")
    + _make_fields("string", "base"),
    features=("lat", "lon"),
)
ENERGY = Layout(
    _make_fields("string", "Date")
    + _make_fields("double", "lat", "lon", "Energy_restante", "Energy_consomme"),
    features=("lat", "lon", "Energy_restante"),
)
BIOPSY = Layout(
    _make_fields("bigint", "id") + _make_fields("double", *MEASURES, "class"),
    features=MEASURES,
)
SCREENING = Layout(
    _make_fields("double", *MEASURES)
    + _make_fields("string", "ville", "nom", "prenom", "dateNaiss", "lat", "lon"),
    features=MEASURES,
)
CONSULT = Layout(
    _make_fields("double", *MEASURES)
    + _make_fields(
        "string", "user", "nom_patient", "prenom_patient", "telephone_patient"
    )
    + _make_fields("string", "lat", "lon", "ville"),
    features=MEASURES,
)
REVIEW = Layout(
    _make_fields("string", "_id")
    + _make_fields("double", "overall")
    + _make_fields("string", "summary", "reviewText"),
    texts=("summary", "reviewText"),
)

TOPIC_LAYOUTS = {
    "trips": TRIP,
    "energy": ENERGY,
    "screenings": SCREENING,
    "consults": CONSULT,
    "reviews": REVIEW,
}
