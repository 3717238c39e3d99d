"""Declared schemas of the operational tables.

Each table has a ``TableSpec``: its columns in stored order with Spark types,
which columns may not be NULL, their defaults, the label set of enum columns,
the primary and unique keys and the row checks. ``RELATIONSHIPS`` lists the
declared references between tables together with what deleting a parent does.
Every job in the package reads these specs instead of restating them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType, _parse_datatype_string

# Label sets of the enum columns, in declared order.
JOB_STAGES = (
    "Designs Sold", "Permitting/Drawings", "Ready For Scheduling", "Project scheduled",
    "In Progress", "Final Walk-through", "Punch list / Touch-ups", "Final payment due",
    "Final payment received", "Final Photos / Videos", "Review requested",
    "Project on hold", "Completed",
)
CREW_TYPES = ("In House", "Sub out")
ENTRY_KINDS = ("Job", "Admin", "Time Off")
COST_CATEGORIES = (
    "Materials", "Subcontractors", "Equipment / Rentals", "Disposal / Dumpster",
    "Permits / Fees", "Fuel / Travel", "Other / Misc",
)
LEAD_STATUSES = ("New", "Contacted", "Estimated", "Won", "Lost")
ESTIMATE_STATUSES = ("Draft", "Sent", "Shown", "Accepted", "Invoiced", "Lost", "Cancelled")
PAYMENT_METHODS = ("Check", "Card", "ACH / Transfer", "Cash", "Financing", "Other")
CREW_ROLES = ("Crew", "Admin", "Manager", "Subcontractor")
OVERHEAD_CATEGORIES = (
    "Accounting & Compliance", "Insurance", "Marketing & Advertising", "Office & Utilities",
    "Software & Subscriptions", "Telecommunications", "Fleet & Vehicle Costs", "Payroll",
    "Facilities & Property", "Training & Education", "Donations", "Other",
)
UPDATE_KINDS = ("Note", "Status Change", "Client Contact", "Issue", "Photo")
REVIEW_METHODS = ("Text", "Email", "In Person", "Phone", "QR Card")

# Retired job stage labels and the current label each was renamed to.
RETIRED_STAGES = {
    "Ready for scheduling": "Ready For Scheduling",
    "Final walk through": "Final Walk-through",
    "Touch-ups": "Punch list / Touch-ups",
    "Final Payment due": "Final payment due",
    "Final photos/videos": "Final Photos / Videos",
    "In progress": "In Progress",
}

# Cost categories that count as material cost; the others are additional cost.
MATERIAL_CATEGORIES = ("Materials", "Subcontractors", "Equipment / Rentals")

# Labor rate used when no settings row says otherwise.
COMPANY_LABOR_RATE = "35.00"

NOW = "now"  # default marker: the load or update time
UUID = "uuid"  # default marker: a fresh random id


@dataclass(frozen=True)
class Col:
    name: str
    dtype: str
    required: bool = False
    default: object = None
    enum: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Check:
    """A row rule: the row breaks it when ``violated`` (a SQL predicate) is true.

    A predicate that evaluates to NULL passes, as a SQL CHECK does.
    """
    name: str
    violated: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    checks: tuple[Check, ...] = ()
    stamped: bool = False  # updates stamp updated_at
    fixed_size: bool = False  # small reference table that does not grow with the business
    cluster_by: str | None = None  # date column stored files are sorted by, for min/max skipping

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def enums(self) -> dict[str, tuple[str, ...]]:
        return {c.name: c.enum for c in self.columns if c.enum}

    @property
    def schema(self) -> StructType:
        ddl = ", ".join(f"`{c.name}` {c.dtype}" for c in self.columns)
        return _parse_datatype_string(ddl)

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


@dataclass(frozen=True)
class Relationship:
    child: str
    child_col: str
    parent: str
    parent_col: str
    on_delete: str  # restrict | cascade | set null


M = "decimal(12,2)"
_S = "string"
_D = "date"
_T = "timestamp"
_B = "boolean"
_I = "int"


def _c(name, dtype, required=False, default=None, enum=None):
    return Col(name, dtype, required, default, enum)


SPECS: dict[str, TableSpec] = {}


def _spec(**kw) -> TableSpec:
    s = TableSpec(**kw)
    SPECS[s.name] = s
    return s


_spec(name="settings", key=("id",), stamped=True, fixed_size=True, columns=(
    _c("id", "bigint", True, 1), _c("labor_rate", "decimal(10,2)", True, "35.00"),
    _c("overhead_pct", "decimal(5,2)", True, "12.00"),
    _c("margin_target", "decimal(5,2)", True, "50.00"), _c("updated_at", _T, True, NOW),
), checks=(Check("settings_singleton", "id <> 1"),))

_spec(name="jobs", key=("job_id",), stamped=True, columns=(
    _c("job_id", _S, True), _c("client_name", _S, True), _c("address_city", _S),
    _c("job_type", _S), _c("stage", _S, True, "Designs Sold", JOB_STAGES),
    _c("crew", _S, enum=CREW_TYPES), _c("manager", _S), _c("sold_date", _D),
    _c("start_date", _D), _c("completed_date", _D), _c("contract_price", M),
    _c("change_orders", M, True, "0.00"), _c("discounts", M, True, "0.00"),
    _c("overhead_pct", "decimal(5,2)", True, "12.00"), _c("permit_required", _B),
    _c("lead_source", _S), _c("drive_folder_url", _S), _c("ghl_opportunity_id", _S),
    _c("monday_item_id", _S), _c("notes", _S), _c("created_at", _T, True, NOW),
    _c("updated_at", _T, True, NOW),
))

_spec(name="time_entries", cluster_by="work_date", key=("entry_id",), columns=(
    _c("entry_id", _S, True, UUID), _c("job_id", _S), _c("person", _S, True),
    _c("work_date", _D, True), _c("clock_in", _S), _c("clock_out", _S),
    _c("hours", "decimal(6,2)", True), _c("kind", _S, True, "Job", ENTRY_KINDS),
    _c("paid", _B, True, False), _c("entered_by", _S), _c("created_at", _T, True, NOW),
), checks=(
    Check("time_entries_hours_check", "hours < 0"),
    Check("job_entries_need_a_job", "kind = 'Job' AND job_id IS NULL"),
))

_spec(name="job_costs", cluster_by="cost_date", key=("cost_id",), columns=(
    _c("cost_id", _S, True, UUID), _c("job_id", _S, True),
    _c("category", _S, True, None, COST_CATEGORIES), _c("vendor", _S),
    _c("amount", M, True), _c("cost_date", _D), _c("notes", _S),
    _c("created_at", _T, True, NOW),
))

_spec(name="payments", cluster_by="paid_on", key=("payment_id",), columns=(
    _c("payment_id", _S, True, UUID), _c("job_id", _S, True), _c("amount", M, True),
    _c("paid_on", _D, True), _c("method", _S, enum=PAYMENT_METHODS), _c("reference", _S),
    _c("is_deposit", _B, True, False), _c("notes", _S), _c("created_at", _T, True, NOW),
), checks=(Check("payments_amount_check", "amount = 0"),))

LEADS_V1_COLUMNS = ("lead_id", "lead_date", "name", "phone", "email", "source", "status",
                    "est_value", "job_id", "created_at")

_spec(name="leads", cluster_by="lead_date", key=("lead_id",), columns=(
    _c("lead_id", _S, True, UUID), _c("lead_date", _D, True), _c("name", _S, True),
    _c("phone", _S), _c("email", _S), _c("source", _S),
    _c("status", _S, True, "New", LEAD_STATUSES), _c("est_value", M), _c("job_id", _S),
    _c("created_at", _T, True, NOW), _c("campaign", _S), _c("service", _S),
    _c("estimate_booked", _B, True, False), _c("estimate_date", _D), _c("sale_date", _D),
    _c("estimate_value", M), _c("closed_revenue", M), _c("manager", _S),
    _c("loss_reason", _S), _c("notes", _S),
))

_spec(name="crew", key=("person_id",), unique=(("name",),), fixed_size=True, columns=(
    _c("person_id", _S, True, UUID), _c("name", _S, True),
    _c("role", _S, True, "Crew", CREW_ROLES), _c("hourly_wage", "decimal(8,2)"),
    _c("active", _B, True, True), _c("started_on", _D), _c("notes", _S),
    _c("created_at", _T, True, NOW),
))

_spec(name="estimates", cluster_by="created_at", key=("estimate_id",), stamped=True, columns=(
    _c("estimate_id", _S, True, UUID), _c("lead_id", _S), _c("job_id", _S),
    _c("client_name", _S, True), _c("job_type", _S), _c("amount", M),
    _c("status", _S, True, "Draft", ESTIMATE_STATUSES), _c("estimator", _S),
    _c("sent_date", _D), _c("shown_date", _D), _c("decided_date", _D),
    _c("design_sent", _B, True, False), _c("design_sold", _B, True, False),
    _c("design_paid", _B, True, False), _c("lost_reason", _S), _c("notes", _S),
    _c("created_at", _T, True, NOW), _c("updated_at", _T, True, NOW),
))

_spec(name="overhead_expenses", key=("expense_id",), stamped=True, fixed_size=True, columns=(
    _c("expense_id", _S, True, UUID), _c("item", _S, True),
    _c("category", _S, True, None, OVERHEAD_CATEGORIES), _c("yearly_cost", M, True),
    _c("in_job_rate", _B, True, True), _c("active", _B, True, True), _c("vendor", _S),
    _c("renews_on", _D), _c("notes", _S), _c("created_at", _T, True, NOW),
    _c("updated_at", _T, True, NOW),
))

_spec(name="job_updates", cluster_by="posted_at", key=("update_id",), columns=(
    _c("update_id", _S, True, UUID), _c("job_id", _S), _c("estimate_id", _S),
    _c("author", _S, True), _c("body", _S, True),
    _c("kind", _S, True, "Note", UPDATE_KINDS), _c("posted_at", _T, True, NOW),
    _c("monday_post_id", _S), _c("author_id", _S), _c("edited_at", _T),
), checks=(Check("update_needs_a_subject", "job_id IS NULL AND estimate_id IS NULL"),))

_spec(name="crew_rate_import", key=("initials",), fixed_size=True, columns=(
    _c("initials", _S, True), _c("rate", "decimal(8,2)", True), _c("mapped_to", _S),
    _c("note", _S),
))

_spec(name="users", key=("id",), columns=(
    _c("id", _S, True), _c("email", _S), _c("raw_user_meta_data", _S),
    _c("created_at", _T),
))

_spec(name="profiles", key=("user_id",), columns=(
    _c("user_id", _S, True), _c("full_name", _S, True), _c("initials", _S, True),
    _c("avatar_color", _S, True, "#5BA8D4"), _c("avatar_url", _S), _c("job_title", _S),
    _c("crew_name", _S), _c("created_at", _T, True, NOW),
))

_spec(name="cold_calls", key=("call_log_id",), columns=(
    _c("call_log_id", _S, True, UUID), _c("call_date", _D, True), _c("caller", _S),
    _c("target_list", _S), _c("calls_made", _I, True, 0), _c("answered", _I, True, 0),
    _c("qualified", _I, True, 0), _c("appointments", _I, True, 0),
    _c("followups", _I, True, 0), _c("sales", _I, True, 0), _c("notes", _S),
    _c("created_at", _T, True, NOW),
))

_spec(name="google_reviews", key=("review_id",), columns=(
    _c("review_id", _S, True, UUID), _c("job_id", _S), _c("client_name", _S, True),
    _c("service", _S), _c("project_city", _S), _c("completed_on", _D),
    _c("request_sent", _B, True, False), _c("request_date", _D),
    _c("request_method", _S, enum=REVIEW_METHODS), _c("followup_sent", _B, True, False),
    _c("followup_date", _D), _c("review_received", _B, True, False),
    _c("received_date", _D), _c("star_rating", _I), _c("notes", _S),
    _c("created_at", _T, True, NOW),
), checks=(Check("star_rating_range", "NOT (star_rating BETWEEN 1 AND 5)"),))

_spec(name="ad_spend", key=("spend_id",), unique=(("month", "platform", "campaign"),),
      fixed_size=True, columns=(
    _c("spend_id", _S, True, UUID), _c("month", _D, True),
    _c("platform", _S, True, "Facebook"), _c("campaign", _S), _c("spend", M, True, "0.00"),
    _c("impressions", _I), _c("clicks", _I), _c("leads", _I, True, 0), _c("notes", _S),
    _c("created_at", _T, True, NOW),
))

_spec(name="weekly_metrics", key=("week_ending",), stamped=True, columns=(
    _c("week_ending", _D, True),
    *[_c(n, _I, True, 0) for n in (
        "job_costing_reviewed", "cold_calls_completed", "calls_received", "calls_missed",
        "callbacks_made", "rough_estimates", "estimates_sent", "estimates_cancelled",
        "design_sent", "design_sold", "jobs_sold", "closed_jobs")],
    _c("closed_revenue", M, True, "0.00"),
    *[_c(n, _I, True, 0) for n in (
        "videos_edited", "videos_posted", "blogs_written", "blogs_posted",
        "review_requests_sent", "reviews_received", "final_photos_needed", "new_leads")],
    _c("notes", _S), _c("created_at", _T, True, NOW), _c("updated_at", _T, True, NOW),
))

# Declared references (child column -> parent column) and their delete actions.
RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship("time_entries", "job_id", "jobs", "job_id", "restrict"),
    Relationship("payments", "job_id", "jobs", "job_id", "restrict"),
    Relationship("job_costs", "job_id", "jobs", "job_id", "cascade"),
    Relationship("job_updates", "job_id", "jobs", "job_id", "cascade"),
    Relationship("leads", "job_id", "jobs", "job_id", "set null"),
    Relationship("estimates", "job_id", "jobs", "job_id", "set null"),
    Relationship("google_reviews", "job_id", "jobs", "job_id", "set null"),
    Relationship("estimates", "lead_id", "leads", "lead_id", "set null"),
    Relationship("job_updates", "estimate_id", "estimates", "estimate_id", "cascade"),
    Relationship("estimates", "estimator", "crew", "name", "set null"),
    Relationship("crew_rate_import", "mapped_to", "crew", "name", "set null"),
    Relationship("profiles", "crew_name", "crew", "name", "set null"),
    Relationship("cold_calls", "caller", "crew", "name", "set null"),
    Relationship("profiles", "user_id", "users", "id", "cascade"),
    Relationship("job_updates", "author_id", "profiles", "user_id", "set null"),
)

# The raw extracts that the loads, checks and reports read.
OPERATIONAL_TABLES = (
    "jobs", "time_entries", "job_costs", "payments", "leads", "estimates", "job_updates",
    "users", "profiles", "crew", "overhead_expenses", "ad_spend",
)


def spec(name: str) -> TableSpec:
    return SPECS[name]
