SELECT * FROM csv_companies
