-- The layout of the ledger changes nothing.
${account_totals}
