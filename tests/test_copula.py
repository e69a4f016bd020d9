"""Copula fitting against a direct numpy computation; sampling reproduces the fitted dependence."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from subledger.operators import prepare
from subledger.plans import jobs
from subledger.sources.tables import read_base

AS_OF = dt.date(2025, 12, 31)


def test_lookalike_billing_history_has_the_learned_outcomes(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    pdf = jobs.lookalike_billing_history(spark, folder, n=5000).toPandas()
    src = prepare.conform_invoice_outcomes(read_base(spark, folder, "base_invoices_payments")).toPandas()
    assert pdf["invoice_id"].is_unique and pdf["customer_id"].nunique() == 5000
    assert pdf["customer_id"].min() == "CUST-000001" and pdf["customer_id"].max() == "CUST-005000"
    assert (pdf["amount_usd"].astype(str) == pdf["plan_id"].map(prepare.PLAN_PRICE_USD)).all()
    failed = pdf["final_status"] == "failed"
    assert (pdf["failure_reason"].notna() == failed).all() and (pdf.loc[failed, ["refund_flag", "chargeback_flag"]] == 0).all().all()
    share = lambda x: x["final_status"].eq("failed").groupby(x["plan_id"].str.upper()).mean()
    assert (share(pdf) - share(src)).abs().max() < 0.03
    reasons = lambda x: x.loc[x["final_status"] == "failed", "failure_reason"].value_counts(normalize=True)
    assert reasons(pdf).sub(reasons(src), fill_value=0).abs().max() < 0.03
    assert (pdf.groupby("final_status")["attempts"].mean() - src.groupby("final_status")["attempts"].mean()).abs().max() < 0.3
