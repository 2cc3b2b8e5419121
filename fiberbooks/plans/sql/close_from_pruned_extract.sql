-- Leaving out the rows that the close cannot use changes nothing.
${monthly_close_job}
