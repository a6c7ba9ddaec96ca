"""Preset constants of the arrest-prediction preparation run.

Every operator takes its column names and numbers as arguments; this frozen
dataclass is the one preset the composite jobs use by default.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class PrepConfig:
    # rolling window length and label
    window_days: int = 365
    label: str = "arrest"
    # split: share of rows in test, seed of the membership hash
    test_share: float = 0.2
    split_seed: int = 42
    # outlier rule: mean +/- n sample deviations of this column
    outlier_n_std: float = 3.0
    outlier_column: str = "distance_crime_to_police_station"
    # mutual-information cut (strictly above keeps) and its seed
    mi_threshold: float = 0.05
    mi_seed: int = 42
    mi_neighbours: int = 3
    # SMOTE to half the majority, then undersample the majority to a 0.8 ratio
    smote_ratio: float = 0.5
    undersample_ratio: float = 0.8
    balance_seed: int = 17
    smote_neighbours: int = 5
    # model search
    search_trials: int = 40
    search_folds: int = 3
    search_seed: int = 1337
    # categorical columns filled with a constant before the split
    constant_fill: tuple = (
        "location_description",
        "primary_type",
        "fbi_code",
        "nearest_police_station_district_name",
    )
    fill_value: str = "UNKNOWN"
    # numeric columns filled with the exact median before the split
    median_fill: tuple = ("distance_crime_to_police_station", "beat", "ward", "community_area")
    # columns dropped before the split
    drop_before_split: tuple = ("date", "description")
    # frequency-encoded categories
    frequency_columns: tuple = (
        "iucr",
        "primary_type",
        "location_description",
        "fbi_code",
        "district",
        "nearest_police_station_district",
        "nearest_police_station_district_name",
        "beat",
        "ward",
        "community_area",
    )
    # one-hot encoded categories (first sorted train value dropped)
    onehot_columns: tuple = ("season", "day_time")
    boolean_tag_columns: tuple = ("domestic",)
    cyclic_column: str = "day_of_week"
    log_column: str = "distance_crime_to_police_station"
    # standardized with train mean and population deviation
    scaled_columns: tuple = ("x_coordinate", "y_coordinate", "distance_crime_to_police_station")
    # dropped as correlated before mutual-information selection
    correlated_drop: tuple = (
        "beat_freq",
        "ward_freq",
        "community_area_freq",
        "nearest_police_station_district_name_freq",
        "fbi_code_freq",
    )
    # columns that are never features
    non_features: tuple = ("id", "split", "arrest", "is_synthetic")
    # the seven features the served model takes, in model order
    serving_features: tuple = (
        "iucr_freq",
        "primary_type_freq",
        "location_description_freq",
        "day_of_week_sin",
        "x_coordinate_standardized",
        "y_coordinate_standardized",
        "distance_crime_to_police_station_standardized",
    )
    model_name: str = "arrest_model"
    extra: dict = field(default_factory=dict)


PRESET = PrepConfig()
