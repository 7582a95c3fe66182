SELECT date, lpu, mpu FROM {{plans.app_totals}}
