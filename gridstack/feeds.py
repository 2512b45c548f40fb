"""The four feeds: names, measures, upstream labels and window offsets."""

from __future__ import annotations

from dataclasses import dataclass, field

# Generation measures in the landed table's column order: production type and
# metric in snake case ("Fossil Gas" + "Actual Aggregated").
GENERATION_MEASURES = (
    "biomass_actual_aggregated",
    "fossil_brown_coal_lignite_actual_aggregated",
    "fossil_gas_actual_aggregated",
    "fossil_hard_coal_actual_aggregated",
    "fossil_oil_actual_aggregated",
    "geothermal_actual_aggregated",
    "hydro_pumped_storage_actual_aggregated",
    "hydro_pumped_storage_actual_consumption",
    "hydro_run_of_river_and_poundage_actual_aggregated",
    "hydro_water_reservoir_actual_aggregated",
    "nuclear_actual_aggregated",
    "other_actual_aggregated",
    "other_renewable_actual_aggregated",
    "solar_actual_aggregated",
    "solar_actual_consumption",
    "waste_actual_aggregated",
    "wind_offshore_actual_aggregated",
    "wind_onshore_actual_aggregated",
    "wind_onshore_actual_consumption",
)

# Production types and metrics as the API usually spells them.
PRODUCTION_TYPES = (
    "Biomass",
    "Fossil Brown coal/Lignite",
    "Fossil Gas",
    "Fossil Hard coal",
    "Fossil Oil",
    "Geothermal",
    "Hydro Pumped Storage",
    "Hydro Run-of-river and poundage",
    "Hydro Water Reservoir",
    "Nuclear",
    "Other",
    "Other renewable",
    "Solar",
    "Waste",
    "Wind Offshore",
    "Wind Onshore",
)
METRICS = ("Actual Aggregated", "Actual Consumption")

# Output measures (16 of the 19) and storage/self consumption (the other 3).
GENERATION_OUTPUT = tuple(m for m in GENERATION_MEASURES if m.endswith("_actual_aggregated"))
GENERATION_CONSUMPTION = tuple(m for m in GENERATION_MEASURES if m.endswith("_actual_consumption"))

# Renewable production types among the output measures.
RENEWABLE_OUTPUT = (
    "biomass_actual_aggregated",
    "geothermal_actual_aggregated",
    "hydro_run_of_river_and_poundage_actual_aggregated",
    "hydro_water_reservoir_actual_aggregated",
    "other_renewable_actual_aggregated",
    "solar_actual_aggregated",
    "wind_offshore_actual_aggregated",
    "wind_onshore_actual_aggregated",
)


@dataclass(frozen=True)
class Feed:
    """One API feed and how it lands.

    ``labels`` maps a normalised upstream label (trimmed, inner white space
    collapsed, lower case) to its measure column.  The generation feed has no
    fixed label map: its measure is ``snake(label) + '_' + snake(metric)``.
    ``day_offset`` is 1 for the day-ahead forecasts, whose window is the day
    after the logical date they are filed under.
    """

    name: str
    measures: tuple[str, ...]
    labels: dict[str, str] = field(default_factory=dict)
    day_offset: int = 0
    required: tuple[str, ...] = ("ts", "country_code")
    measures_required: bool = False

    @property
    def by_snake_name(self) -> bool:
        return not self.labels


ACTUAL_LOAD = Feed(
    "actual_load",
    ("actual_load",),
    {"actual load": "actual_load"},
    required=("ts", "country_code", "actual_load"),
)
LOAD_FORECAST = Feed(
    "load_forecast",
    ("forecasted_load",),
    {"forecasted load": "forecasted_load"},
    day_offset=1,
)
WIND_SOLAR = Feed(
    "wind_and_solar_forecast",
    ("solar", "wind_offshore", "wind_onshore"),
    {"solar": "solar", "wind offshore": "wind_offshore", "wind onshore": "wind_onshore"},
    day_offset=1,
)
GENERATION = Feed("generation", GENERATION_MEASURES, measures_required=True)

FEEDS = {f.name: f for f in (ACTUAL_LOAD, LOAD_FORECAST, WIND_SOLAR, GENERATION)}
FEED_ORDER = tuple(FEEDS)


def feed(name: str) -> Feed:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; expected one of {FEED_ORDER}") from None
