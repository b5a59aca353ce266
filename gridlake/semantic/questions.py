"""Trusted queries for common questions. Each reads only certified metric views, via `{view}` placeholders.

All results share one schema: `subject`, a nullable `period`, and `value`.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class TrustedQuery:
    name: str
    question: str
    unit: str
    sql: str


TRUSTED_QUERIES = (
    TrustedQuery(
        "record_low",
        "How low has daytime demand gone in each region, and on which day?",
        "MW",
        "SELECT network_region, lowest_day, lowest_demand_mw FROM {region_minimum_metrics}",
    ),
    TrustedQuery(
        "most_suppressed_regions",
        "In which five regions does rooftop solar hide the largest share of demand at the minimum?",
        "share",
        """SELECT network_region, NULL, suppression_share FROM {region_minimum_metrics}
        WHERE suppression_share IS NOT NULL ORDER BY suppression_share DESC, network_region LIMIT 5""",
    ),
    TrustedQuery(
        "negative_demand_days",
        "Where and in which months has daytime demand fallen below zero, and how often?",
        "days",
        """SELECT network_region, market_month, negative_days FROM {region_month_minimum_metrics}
        WHERE negative_days > 0""",
    ),
    TrustedQuery(
        "minimum_by_month",
        "How has each region's typical daily minimum moved from month to month?",
        "MW",
        "SELECT network_region, market_month, mean_minimum_mw FROM {region_month_minimum_metrics}",
    ),
    TrustedQuery(
        "worst_weather",
        "In which weather does rooftop solar hide the largest share of demand?",
        "share",
        """SELECT sky || ' and ' || warmth, NULL, suppression_share FROM {weather_minimum_metrics}
        WHERE sky IS NOT NULL AND warmth IS NOT NULL""",
    ),
    TrustedQuery(
        "weekend_effect",
        "How much lower is each region's minimum on weekends than on weekdays?",
        "MW",
        """SELECT network_region, NULL, sum(if(day_type = 'weekday', 1, -1) * mean_minimum_mw)
        FROM {day_type_minimum_metrics} GROUP BY network_region HAVING count(*) = 2""",
    ),
    TrustedQuery(
        "rooftop_share",
        "What share of each region's generation comes from rooftops, month by month?",
        "share",
        """SELECT network_region, market_month, rooftop_share FROM {region_month_energy_metrics}
        WHERE rooftop_share IS NOT NULL""",
    ),
    TrustedQuery(
        "incomplete_months",
        "For which regions and months do under 95% of the hours on reported days have demand?",
        "share",
        """SELECT network_region, market_month, completeness FROM {region_month_energy_metrics}
        WHERE completeness < 0.95""",
    ),
    TrustedQuery(
        "top_solar_postcodes",
        "Which ten postcodes have the most rooftop solar?",
        "kW",
        """SELECT postcode, NULL, installed_kw FROM {postcode_capacity_metrics}
        WHERE technology = 'solar' ORDER BY installed_kw DESC, postcode LIMIT 10""",
    ),
    TrustedQuery(
        "top_battery_postcodes",
        "Which ten postcodes have the most home battery capacity?",
        "kW",
        """SELECT postcode, NULL, installed_kw FROM {postcode_capacity_metrics}
        WHERE technology = 'battery' ORDER BY installed_kw DESC, postcode LIMIT 10""",
    ),
    TrustedQuery(
        "installation_trend",
        "How much capacity was added each year, leaving out the years that still undercount?",
        "kW",
        """SELECT technology, install_year, settled_kw FROM {year_capacity_metrics}
        WHERE settled_kw IS NOT NULL""",
    ),
)
