SELECT * FROM abc_monthly
