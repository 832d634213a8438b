SELECT DISTINCT * FROM car_sales
