SELECT instant, split FROM {{clean_rentals}}
