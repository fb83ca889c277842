"""Fixed schemas of every table the lake reads or writes.

Reading with a fixed schema skips the inference pass over all input and keeps
a batch whose records lack a field from failing analysis.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()

# Log envelope: the declared _source fields in their declared order, all
# nullable, plus the undeclared but always-present _multiline flag.
SOURCE_FIELDS = [
    "_host", "_logtype", "_mac", "_tag", "_file", "_line", "_ts", "_app", "_ip",
    "_ipremote", "level", "logsource", "program", "message", "_lid",
]
SOURCE_SCHEMA = T.StructType(
    [T.StructField("_host", S), T.StructField("_logtype", S), T.StructField("_mac", S),
     T.StructField("_tag", T.ArrayType(S)), T.StructField("_file", S),
     T.StructField("_line", S), T.StructField("_ts", T.LongType()),
     T.StructField("_app", S), T.StructField("_ip", S), T.StructField("_ipremote", S),
     T.StructField("level", S), T.StructField("logsource", S), T.StructField("program", S),
     T.StructField("message", S), T.StructField("_lid", S),
     T.StructField("_multiline", T.BooleanType())])
ENVELOPE_SCHEMA = T.StructType([T.StructField("_source", SOURCE_SCHEMA)])

# Flat log table: the 11 lifted fields, datetime text and an account column.
FLAT_COLUMNS = ["host", "logtype", "mac", "file", "line", "ts", "datetime",
                "app", "ip", "ipremote", "level", "lid", "account"]
# The partitioned form carries the UTC day after datetime.
FLAT_DATED_COLUMNS = ["host", "logtype", "mac", "file", "line", "ts", "datetime", "date",
                      "app", "ip", "ipremote", "level", "lid", "account"]
FLAT_DATED_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType() if c == "ts" else S) for c in FLAT_DATED_COLUMNS])
FLAT_SCHEMA = T.StructType([f for f in FLAT_DATED_SCHEMA.fields if f.name != "date"])

REQUEST_COLUMNS = ["request_id", "datetime", "account_id", "uri", "line"]

# Load ledger: one row per loaded file, partitioned by appName on disk.
LEDGER_SCHEMA = T.StructType([
    T.StructField("appName", S), T.StructField("fileSourceName", S),
    T.StructField("timestamp", T.LongType()), T.StructField("dateTime", S)])

# Card-order feed: date from the file name, then the 14 columns of the file.
ORDER_FILE_COLUMNS = ["orderId", "companyId", "empresa", "cnpj", "flex", "food", "life",
                      "go", "endereco", "bairro", "cep", "cidade", "estado", "destinatario"]
ORDER_COLUMNS = ["date"] + ORDER_FILE_COLUMNS
ORDER_SCHEMA = T.StructType([T.StructField(c, S) for c in ORDER_COLUMNS])

# Order returns: headerless CSV named by position.
RETURN_COLUMNS = ["date", "orderId", "companyId", "Empresa", "account", "type", "trackcode"]
RETURN_SCHEMA = T.StructType([T.StructField(c, S) for c in RETURN_COLUMNS])

# Account statement: eight text columns and four amounts.
STATEMENT_TEXT_COLUMNS = ["Centro_Custo", "Data_Cod", "Data_Orig", "Id_Conta", "Cod_Transacao",
                          "Tipo_Transacao", "Descricao", "Historico"]
AMOUNT_COLUMNS = ["ValorCredito", "ValorDebito", "ValorSaldo", "ValorDestino"]
STATEMENT_COLUMNS = STATEMENT_TEXT_COLUMNS + AMOUNT_COLUMNS
AMOUNT_TYPE = T.DecimalType(18, 2)
STATEMENT_SCHEMA = T.StructType(
    [T.StructField(c, S) for c in STATEMENT_TEXT_COLUMNS]
    + [T.StructField(c, AMOUNT_TYPE) for c in AMOUNT_COLUMNS])

# Typed numeric sample; unsigned source types are widened to the next signed type.
TYPED_SAMPLE_SCHEMA = T.StructType([
    T.StructField("c1", S, False), T.StructField("c2", T.LongType(), False),
    T.StructField("c3", T.ByteType(), False), T.StructField("c4", T.ShortType(), False),
    T.StructField("c5", T.IntegerType(), False), T.StructField("c6", T.LongType(), False),
    T.StructField("c7", T.ShortType(), False), T.StructField("c8", T.IntegerType(), False),
    T.StructField("c9", T.LongType(), False), T.StructField("c10", T.DecimalType(20, 0), False),
    T.StructField("c11", T.FloatType(), False), T.StructField("c12", T.DoubleType(), False),
    T.StructField("c13", S, False)])
# Ranges of the unsigned source types, checked after widening.
UNSIGNED_RANGES = {"c2": 2**32 - 1, "c7": 2**8 - 1, "c8": 2**16 - 1,
                   "c9": 2**32 - 1, "c10": 2**64 - 1}
