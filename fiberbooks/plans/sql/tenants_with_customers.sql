-- A contract run of any other tenant changes nothing.
SELECT DISTINCT tenant FROM (${coded_ports}) WHERE all_digits
