"""Business constants: the values that the operational systems use, and the reporting calendar."""

from datetime import date

# Tenants: one per brand. A port belongs to BWA when its seal contains the marker.
MAIN = "main"
BWA = "bwa"
TENANTS = (MAIN, BWA)
BWA_SEAL_MARKER = "BWA"

# Project tool: the stage of a finished work, the list its card belongs to, and the property labels.
FINISHED_STAGE = "OBRAS FINALIZADAS"
FINISHED_LIST_NAME = "Obras Finalizadas"
SEPARATOR_PROPERTY_TYPE = "separator"
WORK_TYPE_LABEL = "Tipo de obra"
COORDINATES_LABEL = "Coordenadas"
PERMIT_LABEL = "Permisos OK"
QUOTE_DATE_LABEL = "Fecha solicitud cotización"
BUDGET_LABEL = "Cotización OBRA USD:"
NAP_LIST_LABEL = "Nomenclatura NAPs"
PROPERTY_LABELS = (
    WORK_TYPE_LABEL,
    COORDINATES_LABEL,
    PERMIT_LABEL,
    QUOTE_DATE_LABEL,
    BUDGET_LABEL,
    NAP_LIST_LABEL,
)

# Inventory: the device type of an access point (NAP), and the states of a port that is in use.
NAP_DEVICE_TYPE = 3
RESERVED_STATE = "RESERVADO"
OCCUPIED_STATE = "OCUPADO"

# Wholesale: the state of a registration whose port is in service.
INSTALLED_STATE = "INSTALADA"

# Billing: ledger entry kinds, credit note bill types, contract statuses, and log markers for a migration to fiber.
BILL = "bill"
PAYMENT = "payment"
CREDIT_NOTE_TYPES = (4, 8, 11, 15, 17)
ACTIVE_STATUS = "active"
TERMINATED_STATUS_MARKER = "low"
NODE_CHANGE_MARKER = "Nodo"
FIBER_MARKER = "FTTH"

# Helpdesk: the category and state of a completed technology change.
TECH_CHANGE_CATEGORY = 137
RESOLVED_STATE = "cerrado (resuelto)"

# Calendar: the books close on this day of each month. No job reads the system clock, so runs are reproducible.
CLOSING_DAY = 28
FIRST_REPORTED_MONTH = date(2021, 1, 1)
DEFAULT_RUN_DATE = date(2024, 1, 28)
