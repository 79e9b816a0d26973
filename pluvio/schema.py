"""Names, levels and valid ranges of the weather reading schema."""

from __future__ import annotations

# The four numeric measures of a reading, in source column order.
MEASURES = ["humidite", "precipitations", "vitesse_vent", "temperature_moyenne"]

# The two categorical dimensions of a reading.
DIMENSIONS = ["region", "saison"]

# The six reading columns in source file order.
READING_COLUMNS = [
    "humidite",
    "precipitations",
    "vitesse_vent",
    "region",
    "saison",
    "temperature_moyenne",
]

# Integer-valued measures (stored as bigint).
INTEGER_MEASURES = ["humidite", "precipitations", "vitesse_vent"]

# Canonical region labels.
REGIONS = ["Centre", "Est", "Nord", "Ouest", "Sud"]

# Canonical season labels: rainy season, dry season.
RAINY = "saison_des_pluies"
DRY = "saison_sèche"
SEASONS = [RAINY, DRY]

# Lower-cased spellings accepted for each canonical label.  The season
# "saison_seche" (written without the accent) means the dry season.
REGION_SPELLINGS = {"centre": "Centre", "est": "Est", "nord": "Nord", "ouest": "Ouest", "sud": "Sud"}
SEASON_SPELLINGS = {
    "saison_des_pluies": RAINY,
    "saison_sèche": DRY,
    "saison_seche": DRY,
}

# Valid closed ranges of the measures; values outside become missing.
# None means unbounded on that side.
VALID_RANGES = {
    "humidite": (0, 100),
    "precipitations": (0, None),
    "vitesse_vent": (0, None),
    "temperature_moyenne": (-90.0, 60.0),
}

# Columns of the cleaned reading table, in order.
CLEAN_COLUMNS = [
    "obs_id",
    "station_id",
    "observed_at",
    "received_at",
    "humidite",
    "precipitations",
    "vitesse_vent",
    "region",
    "saison",
    "temperature_moyenne",
]

# Features of the reading models: three measures and two coded labels.
MODEL_FEATURES = ["humidite", "precipitations", "vitesse_vent", "region", "saison"]
MODEL_TARGET = "temperature_moyenne"

# Model families in comparison order.
MODEL_TYPES = ["linear", "random_forest", "gradient_boosting", "xgboost"]
