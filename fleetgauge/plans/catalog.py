"""Reports by name, for running them from the command line or a scheduler."""

from __future__ import annotations

import inspect

from fleetgauge.plans import audits, equipment, fuel, fuel_activity, network, parts, summaries, upkeep, warehouse, work_orders

# Report functions that take the tables first and keyword parameters after.
REPORTS = {
    "miles_driven": fuel.miles_driven,
    "hours_used": fuel.hours_used,
    "fuel_efficiency": fuel.fuel_efficiency,
    "fuel_transaction_breakdown": fuel.fuel_transaction_breakdown,
    "utilization_vs_reported": fuel.utilization_vs_reported,
    "fuel_exceptions": fuel.fuel_exceptions,
    "tank_daily_totalizer": fuel.tank_daily_totalizer,
    "equipment_roster": equipment.equipment_roster,
    "stale_meter_readings": equipment.stale_meter_readings,
    "equipment_location_history": equipment.equipment_location_history,
    "unlicensed_equipment_locations": equipment.unlicensed_equipment_locations,
    "idle_units": equipment.idle_units,
    "pm_parts_by_unit": parts.pm_parts_by_unit,
    "pm_units_by_part": parts.pm_units_by_part,
    "parts_issue_accounting": parts.parts_issue_accounting,
    "work_order_costs": work_orders.work_order_costs,
    "work_order_labor": work_orders.work_order_labor,
    "work_order_parts": work_orders.work_order_parts,
    "work_order_invoice_costs": work_orders.work_order_invoice_costs,
    "work_orders_missing_codes": work_orders.work_orders_missing_codes,
    "unit_cost_of_ownership": work_orders.unit_cost_of_ownership,
    "top_units_by_repair_cost": work_orders.top_units_by_repair_cost,
    "virtual_load_audit": warehouse.virtual_load_audit,
    "small_parcel_eligibility": warehouse.small_parcel_eligibility,
    "tank_running_balance": fuel_activity.tank_running_balance,
    "fuel_data_quality_summary": fuel_activity.fuel_data_quality_summary,
    "tank_stick_readings": fuel_activity.tank_stick_readings,
    "fuel_card_exceptions": audits.fuel_card_exceptions,
    "tank_reconciliation": audits.tank_reconciliation,
    "unit_meter_replacements": audits.unit_meter_replacements,
    "cost_rollup": summaries.cost_rollup,
    "job_cost_monthly": upkeep.job_cost_monthly,
    "pm_usage_since_service": upkeep.pm_usage_since_service,
    "load_volume": warehouse.load_volume,
    "tank_network_components": network.tank_network_components,
}


def parameters(name: str) -> list[str]:
    """The keyword parameters of a report, in order."""
    return list(inspect.signature(REPORTS[name]).parameters)[1:]


def bind(name: str, values: dict[str, str]) -> dict:
    """Convert text parameter values to the report's annotated types (int, list; others stay text)."""
    sig = inspect.signature(REPORTS[name])
    out = {}
    for key, text in values.items():
        if key not in sig.parameters:
            raise KeyError(f"{name} has no parameter {key!r}; it takes {parameters(name)}")
        annotation = str(sig.parameters[key].annotation)
        if annotation.startswith("int"):
            out[key] = int(text)
        elif "Sequence" in annotation:
            out[key] = [v for v in text.split(",") if v]
        else:
            out[key] = text
    return out
