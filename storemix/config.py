"""Business constants of the analyses.

The values below are the chain's operating conventions: which till
transaction codes count as sales, which store is excluded from the marts,
which hierarchy node is the cutting service, and the exact label texts the
published tables carry.  They are grouped in frozen dataclasses so a job can
be re-run with another scope without touching operator code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Till transaction codes counted as sales by the marts and intraday KPIs.
SALE_TRANSACTION_TYPES: tuple[int, ...] = (48, 50, 52, 47, 1, 54, 49, 2, 9, 8)
# Till transaction codes used to build baskets for the association reports.
BASKET_TRANSACTION_TYPES: tuple[int, ...] = (48, 50, 52, 47, 1)

# Article kind of a service line (cutting, delivery, ...).
SERVICE_ARTICLE_KIND = 9
# Store left out of the sale-type marts.
EXCLUDED_MART_STORE = 380
# Department left out of the intraday KPIs.
EXCLUDED_INTRADAY_DEPARTMENT = 1

# Hierarchy node (department, sub-department, type) of the cutting service.
CUTTING_SERVICE = (2, 30, 10)

# Sale types, in decision order, with the column suffix of each in the marts.
SALE_TYPE_PROJECT_WITH_APPOINTMENT = "Vente projet avec rdv"
SALE_TYPE_PROJECT = "Vente projet sans rdv"
SALE_TYPE_ASSISTED = "LS avec acte de vente"
SALE_TYPE_SELF_SERVICE = "LS sans acte de vente"
SALE_TYPE_SUFFIXES: tuple[tuple[str, str], ...] = (
    (SALE_TYPE_SELF_SERVICE, "_sans_acte"),
    (SALE_TYPE_ASSISTED, "_avec_acte"),
    (SALE_TYPE_PROJECT, "_sans_rdv"),
    (SALE_TYPE_PROJECT_WITH_APPOINTMENT, "_avec_rdv"),
)

# Appointment status meaning the customer came.
ATTENDED_STATUS = "Venu"
# Days after an appointment during which a document is attributed to it.
APPOINTMENT_WINDOW_DAYS = 180

# Customer segment labels of the attractiveness mart.
TYP_PRO_PRIVATE = "1 - Particuliers"
TYP_PRO_PROFESSIONAL = "2 - Déclaré & suspectés"
TYP_CLI_PRIVATE = "1 - Particuliers"
TYP_CLI_HOME_TRADE = "2 - Pros habitat"
TYP_CLI_OTHER_TRADE = "3 - Autres pros"

# Household lifecycle segments and the new-customer flag each one gives.
LIFECYCLE_NEW = ("NOUVEAUX", "ACTIFS_N")
LIFECYCLE_RETURNING = ("ACTIFS_N-1", "ACTIFS_N-2", "ACTIFS_N-3")
LIFECYCLE_UNIDENTIFIED = "NON_IDENTIFIES"

# Counter zones whose name contains this text (any case) are staff or passage zones.
EXCLUDED_ZONE_TEXT = "ssa"
# Plausible band of checkouts per visitor.
CONVERSION_BAND = (0.3, 0.7)

MART_START = dt.date(2022, 1, 1)
CONVERSION_START = dt.date(2023, 1, 1)
#: Stores run by franchisees.
FRANCHISED_STORES = (290, 292, 293, 294, 295, 296, 297, 298, 380)
ATTRACTIVENESS_START = dt.date(2023, 1, 1)
ASSOCIATION_YEAR = 2024
#: First and last day of the stored customer summaries.
CUSTOMER_SUMMARY_PERIOD = (dt.date(2023, 1, 1), dt.date(2025, 3, 31))


@dataclass(frozen=True)
class LineScope:
    """Which till lines an analysis reads.

    ``article_filter`` keeps only lines whose article is known and is not a
    service; without it unknown articles stay with a null hierarchy.
    """

    name: str
    start: dt.date | None
    end: dt.date | None
    transaction_types: tuple[int, ...]
    article_filter: bool = True
    excluded_store: int | None = None
    excluded_department: int | None = None


def marts_v1(as_of: dt.date) -> LineScope:
    """Sale-type marts: sales since 2022 to the run date, services excluded."""
    return LineScope("marts_v1", MART_START, as_of, SALE_TRANSACTION_TYPES,
                     article_filter=True, excluded_store=EXCLUDED_MART_STORE)


def marts_v2(as_of: dt.date) -> LineScope:
    """Wider marts scope: as v1, keeping services and unknown articles."""
    return LineScope("marts_v2", MART_START, as_of, SALE_TRANSACTION_TYPES,
                     article_filter=False, excluded_store=EXCLUDED_MART_STORE)


def association_scope(year: int = ASSOCIATION_YEAR,
                      transaction_types: tuple[int, ...] = BASKET_TRANSACTION_TYPES) -> LineScope:
    """Basket reports: one calendar year of sales, services excluded."""
    return LineScope("association", dt.date(year, 1, 1), dt.date(year, 12, 31),
                     transaction_types, article_filter=True)


def intraday_scope(start: dt.date = dt.date(2025, 3, 1),
                   end: dt.date = dt.date(2025, 3, 12)) -> LineScope:
    """Intraday KPIs: a short period, services and department 1 excluded."""
    return LineScope("intraday", start, end, SALE_TRANSACTION_TYPES,
                     article_filter=True,
                     excluded_department=EXCLUDED_INTRADAY_DEPARTMENT)


@dataclass(frozen=True)
class IntradayParams:
    """Stores, hours and period of the quarter-hour report."""

    start: dt.date = dt.date(2025, 3, 1)
    end: dt.date = dt.date(2025, 3, 12)
    stores: tuple[int, ...] = (45, 172)
    first_hour: int = 7
    last_hour: int = 9
    minutes: int = 15


# The comparable prior-year dates of the default intraday period.
INTRADAY_PRIOR_YEAR = IntradayParams(start=dt.date(2024, 3, 2), end=dt.date(2024, 3, 13))


@dataclass(frozen=True)
class AssociationParams:
    """Top-k sizes and support percentiles of the basket reports."""

    top_k: int = 10
    monthly_top_k: int = 5
    monthly_quantile: float = 0.5
    store_quantile: float = 0.2
    relative_rank_error: float = 0.01
