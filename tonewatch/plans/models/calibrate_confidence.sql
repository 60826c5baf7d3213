WITH $calibration
SELECT * FROM calibration
