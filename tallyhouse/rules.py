"""Business rules of the finance warehouse: the lists and periods that controllers maintain."""

from datetime import date

# Every fact date must fall in the warehouse calendar.
CALENDAR_START = date(2022, 1, 1)
CALENDAR_END = date(2026, 12, 31)

# The last day for which the books are closed. Used as the default by jobs that take a day,
# month or cutoff.
CLOSING_DAY = date(2025, 12, 31)

MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)

# Workbook header -> column of the staged ledger.
LEDGER_HEADERS = {
    "DOCUMENTO": "documento",
    "CONTA": "conta",
    "CIDADE APÓS RATEIO": "cidade_apos_rateio",
    "DATA": "data_lancamento",
    "TOTAL RE": "total_re",
    "HISTÓRICO": "historico",
    "OBSERVAÇÃO": "observacao",
}

# Headers required to load a workbook.
REQUIRED_HEADERS = ("CONTA", "CIDADE APÓS RATEIO", "DATA", "TOTAL RE")

# Workbook header -> column of the chart of accounts.
CHART_HEADERS = {
    "CONTA": "conta",
    "ITEM DA DRE": "item_da_dre",
    "DETALHES DO ITEM DA DRE": "detalhes_do_item_da_dre",
    "NATUREZA": "natureza",
}

# Normalized ledger spelling -> normalized canonical city name.
CITY_ALIASES = {
    "BETIM REGIONAL": "BETIM",
    "DIVINOPOLIS REGIONAL": "DIVINOPOLIS",
    "ITAJUBA REGIONAL": "ITAJUBA",
    "ITAUNA REGIONAL": "ITAUNA",
    "LAVRAS REGIONAL": "LAVRAS",
    "PASSOS REGIONAL": "PASSOS",
    "UNAI REGIONAL": "UNAI",
    "VARGINHA REGIONAL": "VARGINHA",
    "MONTES CLAROS REGIONAL": "MONTES CLAROS",
    "SAO PAULO": "TAUBATE",
    "SAO PAULO REGIONAL": "TAUBATE",
    "SAPUCAI MIRIM": "SAPUCAI-MIRIM",
}

# Ledger cities known to be out of scope. As long as they match no warehouse city, their entries
# are dropped instead of blocking the load.
OUT_OF_SCOPE_CITIES = ("CONGONHAL", "SAO TOME DAS LETRAS", "CAXAMBU", "AXIS TELECOM")

# Name substrings that identify internal customers and test cities in the CRM.
INTERNAL_CUSTOMER_KEYWORDS = ("MASTER", "RBC")
TEST_CITY_KEYWORDS = ("TESTE",)

# CRM regions and cities that exist for bookkeeping only; matched exactly.
BOOKKEEPING_REGIONS = ("ALUGUEIS", "AXIS", "INATIVO")
BOOKKEEPING_CITIES = ("ALUGUEIS", "AXIS TELECOM", "SAO TOME DAS LETRAS")

# CRM contract status -> column of the customer fact table.
STATUS_COLUMNS = {
    "Aguardando Conexão": "aguardando_conexao",
    "Cancelado": "cancelado",
    "Conectado/Ativo": "conectado_ativo",
    "Conectado/Inadimplente Parcial": "conectado_inadimplente_parcial",
    "Conectado/Inadimplente Total": "conectado_inadimplente_total",
    "Inadimplente": "inadimplente",
    "Pausado": "pausado",
}

# Status precedence: a contract with multiple statuses on one day takes the first in this order.
STATUSES = tuple(sorted(STATUS_COLUMNS))
OVERDUE_STATUSES = (
    "Conectado/Inadimplente Parcial",
    "Conectado/Inadimplente Total",
    "Inadimplente",
)
ACTIVE_STATUSES = ("Conectado/Ativo", *OVERDUE_STATUSES)

# Brazilian taxpayer types and the number of digits in their tax IDs.
PERSON, COMPANY = "CPF", "CNPJ"
TAX_ID_DIGITS = {PERSON: 11, COMPANY: 14}
TAXPAYER_TYPES = tuple(TAX_ID_DIGITS)

# Labels of the income statement's main natures (account categories).
REVENUE = "RECEITA"
DEDUCTION = "DEDUÇÃO"
COST = "CUSTO"
EXPENSE = "DESPESA"
