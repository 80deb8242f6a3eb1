"""Column layouts of the four travel feeds, the fact table and their fill defaults."""

from __future__ import annotations

# Trip key shared by all four feeds.
TRIP_KEY = ["id_viagem", "numero_da_proposta"]

# Provenance columns added when a feed file is staged: the delivered file and its line number.
PROVENANCE = ["arquivo", "linha"]

# Legs feed (2023_Trecho.csv), 14 columns by position.
LEG_COLUMNS = [
    "id_viagem", "numero_da_proposta", "sequencia_trecho",
    "origem_data", "origem_pais", "origem_uf", "origem_cidade",
    "destino_data", "destino_pais", "destino_uf", "destino_cidade",
    "meio_de_transporte", "numero_diarias", "em_missao",
]

# Tickets feed (2023_Passagem.csv), 19 columns by position.
TICKET_COLUMNS = [
    "id_viagem", "numero_da_proposta", "meio_de_transporte",
    "pais_origem_ida", "uf_origem_ida", "cidade_origem_ida",
    "pais_destino_ida", "uf_destino_ida", "cidade_destino_ida",
    "pais_origem_volta", "uf_origem_volta", "cidade_origem_volta",
    "pais_destino_volta", "uf_destino_volta", "cidade_destino_volta",
    "valor_da_passagem", "taxa_de_servico", "data_emissao_compra", "hora_emissao_compra",
]

# Trips feed as staged (2023_Viagem.csv): the 22 business columns.
TRIP_COLUMNS = [
    "id_viagem", "numero_da_proposta", "situacao", "viagem_urgente", "justificativa_urgencia_viagem",
    "codigo_orgao_superior", "nome_orgao_superior", "codigo_orgao_solicitante", "nome_orgao_solicitante",
    "cpf_viajante", "nome", "cargo", "funcao", "descricao_funcao",
    "periodo_data_inicio", "periodo_data_fim", "destinos", "motivo",
    "valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos",
]

# Portal headers of the trips member and the name each is given; positions 0-4 and 7-17.
TRIP_HEADER_NAMES = {
    "Identificador do processo de viagem": "id_viagem",
    "Número da Proposta (PCDP)": "numero_da_proposta",
    "Situação": "situacao",
    "Viagem Urgente": "viagem_urgente",
    "Justificativa Urgência Viagem": "justificativa_urgencia_viagem",
    "Código órgão solicitante": "codigo_orgao_solicitante",
    "Nome órgão solicitante": "nome_orgao_solicitante",
    "CPF viajante": "cpf_viajante",
    "Nome": "nome",
    "Cargo": "cargo",
    "Função": "funcao",
    "Descrição Função": "descricao_funcao",
    "Período - Data de início": "periodo_data_inicio",
    "Período - Data de fim": "periodo_data_fim",
    "Destinos": "destinos",
    "Motivo": "motivo",
}
TRIP_MEMBER_POSITIONS = [0, 1, 2, 3, 4, 7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17]

# Payments feed (2023_Pagamento.csv), 10 columns by position.
PAYMENT_COLUMNS = [
    "id_viagem", "numero_da_proposta", "codigo_orgao_superior", "nome_orgao_superior",
    "codigo_orgao_pagador", "nome_orgao_pagador",
    "codigo_unidade_gestora_pagadora", "nome_unidade_gestora_pagadora",
    "tipo_pagamento", "valor",
]

# Business columns of each staged feed table (provenance excluded).
FEED_COLUMNS = {
    "viagem": TRIP_COLUMNS,
    "trecho": LEG_COLUMNS,
    "passagem": TICKET_COLUMNS,
    "pagamento": PAYMENT_COLUMNS,
}

# Member file name of each feed in a delivery folder or archive.
FEED_FILES = {
    "viagem": "2023_Viagem.csv",
    "trecho": "2023_Trecho.csv",
    "passagem": "2023_Passagem.csv",
    "pagamento": "2023_Pagamento.csv",
}
REQUIRED_FILES = ["2023_Viagem.csv", "2023_Trecho.csv", "2023_Passagem.csv", "2023_Pagamento.csv"]

# Expected field count of each member; trips accept this many or more.
MEMBER_WIDTHS = {
    "2023_Viagem.csv": 18,
    "2023_Trecho.csv": 14,
    "2023_Passagem.csv": 19,
    "2023_Pagamento.csv": 10,
}

# Fill values of the fact transform.
FOREIGN_PLACEHOLDER = "UF/Estado/Província estrangeira"
NO_INFORMATION = "Sem informação"
PROTECTED_ID = "Informação protegida por sigilo"
NO_PAYER_NAME = "Sem Informação"
TICKET_PAYMENT_TYPE = "PASSAGEM"
PER_DIEM_PAYMENT_TYPE = "DIÁRIAS"

# Leg columns that the fact transform title-cases.
LEG_TITLE_COLUMNS = ["origem_pais", "origem_cidade", "destino_pais", "destino_cidade"]

# Ticket columns that the fact carries and forward-fills.
TICKET_FACT_COLUMNS = ["valor_da_passagem", "taxa_de_servico", "data_emissao_compra", "hora_emissao_compra"]

# Trip columns of the fact, in fact order.
TRIP_FACT_COLUMNS = [
    "situacao", "viagem_urgente", "justificativa_urgencia_viagem",
    "codigo_orgao_solicitante", "nome_orgao_solicitante",
    "cpf_viajante", "nome", "cargo", "funcao", "descricao_funcao",
    "periodo_data_inicio", "periodo_data_fim", "destinos", "motivo",
]
TRIP_DEFAULTS = {
    "justificativa_urgencia_viagem": NO_INFORMATION,
    "cpf_viajante": PROTECTED_ID,
    "descricao_funcao": NO_INFORMATION,
    "cargo": NO_INFORMATION,
}

# Payer columns of the fact, in fact order.
PAYER_COLUMNS = [
    "codigo_orgao_superior", "nome_orgao_superior", "codigo_orgao_pagador", "nome_orgao_pagador",
    "codigo_unidade_gestora_pagadora", "nome_unidade_gestora_pagadora",
]

# Leg columns of the fact, in fact order (numero_diarias is dropped).
LEG_FACT_COLUMNS = [c for c in LEG_COLUMNS if c != "numero_diarias"]

# The 37 fact columns, in order.
FACT_COLUMNS = LEG_FACT_COLUMNS + TICKET_FACT_COLUMNS + TRIP_FACT_COLUMNS + PAYER_COLUMNS

# Declared types of the typed fact table (text columns are declared varchar(255)).
FACT_TYPES = {
    "id_viagem": "bigint",
    "sequencia_trecho": "int",
    "origem_data": "date",
    "destino_data": "date",
    "valor_da_passagem": "money",
    "taxa_de_servico": "money",
    "data_emissao_compra": "date",
    "hora_emissao_compra": "time",
    "viagem_urgente": "yesno",
    "codigo_orgao_solicitante": "int",
    "periodo_data_inicio": "date",
    "periodo_data_fim": "date",
    "codigo_orgao_superior": "int",
    "codigo_orgao_pagador": "int",
    "codigo_unidade_gestora_pagadora": "int",
}
TEXT_LIMIT = 255
