"""Schemas of the raw file, the two typed tables, the status feed and scores."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw accepted-loan columns in file order; every field is text.
RAW_COLUMNS = [
    "id", "member_id", "loan_amnt", "funded_amnt", "term", "int_rate", "installment", "grade",
    "sub_grade", "emp_title", "emp_length", "home_ownership", "annual_inc", "verification_status",
    "issue_d", "loan_status", "pymnt_plan", "desc", "purpose", "title", "zip_code", "addr_state",
    "dti", "delinq_2yrs", "earliest_cr_line", "fico_range_low", "fico_range_high",
    "inq_last_6mths", "open_acc", "revol_bal", "revol_util", "total_acc", "last_pymnt_d",
    "policy_code", "application_type", "source_file",
]

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

BORROWERS_SCHEMA = T.StructType([
    T.StructField("borrower_id", T.LongType(), True),
    T.StructField("annual_income", T.DoubleType(), True),
    T.StructField("emp_length", T.IntegerType(), True),
    T.StructField("home_ownership", T.StringType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("dti", T.DoubleType(), True),
    T.StructField("fico", T.DoubleType(), True),
])

LOANS_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType(), True),
    T.StructField("borrower_id", T.LongType(), True),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("grade", T.StringType(), True),
    T.StructField("sub_grade", T.StringType(), True),
    T.StructField("int_rate", T.DoubleType(), True),
    T.StructField("purpose", T.StringType(), True),
    T.StructField("term", T.IntegerType(), True),
    T.StructField("issue_date", T.DateType(), True),
    T.StructField("status", T.StringType(), True),
])

STATUS_FEED_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType(), True),
    T.StructField("as_of", T.DateType(), True),
    T.StructField("loan_status", T.StringType(), True),
    T.StructField("total_pymnt", T.DoubleType(), True),
    T.StructField("recoveries", T.DoubleType(), True),
    T.StructField("received_at", T.TimestampType(), True),
])

SCORES_SCHEMA = T.StructType([
    T.StructField("model", T.StringType(), True),
    T.StructField("loan_id", T.LongType(), True),
    T.StructField("label", T.IntegerType(), True),
    T.StructField("score", T.DoubleType(), True),
])

LOAN_COLUMNS = [f.name for f in LOANS_SCHEMA.fields]
BORROWER_COLUMNS = [f.name for f in BORROWERS_SCHEMA.fields]

# Loan outcomes kept by the load, and the statuses they become.
COMPLETED_RAW_STATUSES = ["Fully Paid", "Charged Off"]
LOAN_STATUSES = ["paid", "default"]
