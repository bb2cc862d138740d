"""Schema definitions for the five kinds of delivered file and the stored input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_DATE = DateType()
_DOUBLE = DoubleType()
_LONG = LongType()
_TIMESTAMP_NTZ = TimestampNTZType()
_STRING_ARRAY = ArrayType(_STRING)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FIELDWORK_FIELDS = {
    "published_on": _DATE,
    "field_start": _DATE,
    "field_end": _DATE,
    "source": _STRING,
    "sponsor": _STRING,
}
_OBSERVATION_FIELDS = {
    **_FIELDWORK_FIELDS,
    "wave_id": _STRING,
    "scenario_id": _STRING,
    "scenario": _STRING,
    "entity": _STRING,
    "score": _DOUBLE,
    "sample_size": _DOUBLE,
    "coverage": _STRING,
    "source_url": _STRING,
}
_DUEL_FIELDS = {
    **_FIELDWORK_FIELDS,
    "duel_id": _STRING,
    "duel": _STRING,
    "entity": _STRING,
    "score": _DOUBLE,
    "sample_size": _LONG,
    "undecided_pct": _DOUBLE,
    "source_url": _STRING,
}
_MEASURE_FIELDS = {
    "entity": _STRING,
    "party": _STRING,
    "measure": _STRING,
    "category": _STRING,
    "budget_direction": _STRING,
    "amount_announced": _DOUBLE,
    "amount_low": _DOUBLE,
    "amount_high": _DOUBLE,
    "horizon": _STRING,
    "funding_announced": _STRING,
    "source_url": _STRING,
    "source_date": _STRING,
    "status": _STRING,
    "costing_precision": _STRING,
    "funding_identified": _STRING,
    "legal_vehicle": _STRING,
    "eu_constraint": _STRING,
    "political_constraint": _STRING,
    "economic_note": _STRING,
    "political_note": _STRING,
    "confidence": _STRING,
}
_INDICATOR_FIELDS = {
    "indicator": _STRING,
    "value": _DOUBLE,
    "unit": _STRING,
    "source": _STRING,
    "source_url": _STRING,
}
_CHANGE_LOG_FIELDS = {"changed_on": _DATE, "kind": _STRING, "description": _STRING}

# Schema of each kind of delivered CSV file after type casting.
FILE_SCHEMAS = {
    "observations": _build_schema(**_OBSERVATION_FIELDS),
    "duels": _build_schema(**_DUEL_FIELDS),
    "measures": _build_schema(**_MEASURE_FIELDS),
    "indicators": _build_schema(**_INDICATOR_FIELDS),
    "changes": _build_schema(**_CHANGE_LOG_FIELDS),
}

# Stored tables keep manually entered scores and first-round sample sizes as raw strings.
_RAW_OBSERVATION_FIELDS = {
    **_OBSERVATION_FIELDS,
    "score": _STRING,
    "sample_size": _STRING,
}
_RAW_DUEL_FIELDS = {**_DUEL_FIELDS, "score": _STRING}
_ID_FIELDS = {"row_id": _LONG, "contest_id": _LONG}

TABLE_SCHEMAS = {
    "observations": _build_schema(**_ID_FIELDS, **_RAW_OBSERVATION_FIELDS),
    "observation_updates": _build_schema(
        update_id=_LONG,
        contest_id=_LONG,
        issued_at=_TIMESTAMP_NTZ,
        withdrawn=BooleanType(),
        **_RAW_OBSERVATION_FIELDS,
    ),
    "duels": _build_schema(**_ID_FIELDS, **_RAW_DUEL_FIELDS),
    "policy_measures": _build_schema(**_ID_FIELDS, **_MEASURE_FIELDS),
    "macro_indicators": _build_schema(**_ID_FIELDS, **_INDICATOR_FIELDS),
    "change_log": _build_schema(**_ID_FIELDS, **_CHANGE_LOG_FIELDS),
    "csv_files": _build_schema(
        file_id=_LONG,
        contest_id=_LONG,
        kind=_STRING,
        received_at=_TIMESTAMP_NTZ,
        content=_STRING,
    ),
    "view_settings": _build_schema(
        setting_id=_LONG,
        contest_id=_LONG,
        scenario=_STRING,
        sources=_STRING_ARRAY,
        sigma=_DOUBLE,
        draws=_LONG,
        focus_entity=_STRING,
        entities=_STRING_ARRAY,
        categories=_STRING_ARRAY,
    ),
    "entity_aliases": _build_schema(label=_STRING, entity_norm=_STRING),
}

# Maps French CSV headers to canonical column names.
FRENCH_HEADERS = {
    "publication": "published_on",
    "terrain_start": "field_start",
    "terrain_end": "field_end",
    "institut": "source",
    "commanditaire": "sponsor",
    "poll_id": "wave_id",
    "candidat": "entity",
    "echantillon_exprimes": "sample_size",
    "couverture": "coverage",
    "nsp_pct": "undecided_pct",
    "parti": "party",
    "mesure": "measure",
    "categorie": "category",
    "sens_budgetaire": "budget_direction",
    "montant_annonce_mde": "amount_announced",
    "montant_externe_bas_mde": "amount_low",
    "montant_externe_haut_mde": "amount_high",
    "financement_annonce": "funding_announced",
    "source_officielle": "source_url",
    "date_source": "source_date",
    "statut_2027": "status",
    "precision_chiffrage": "costing_precision",
    "financement_identifie": "funding_identified",
    "vehicule_juridique": "legal_vehicle",
    "contrainte_europeenne": "eu_constraint",
    "contrainte_politique": "political_constraint",
    "realite_economique": "economic_note",
    "realite_politique": "political_note",
    "niveau_confiance": "confidence",
    "indicateur": "indicator",
    "valeur": "value",
    "unite": "unit",
    "url": "source_url",
    "date": "changed_on",
    "type": "kind",
}
