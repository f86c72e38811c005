-- One rate per code: the rate on the code's last line.
SELECT code, arg_max(rate, line_no) AS rate FROM fx_rates GROUP BY code
