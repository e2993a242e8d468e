4.25::DOUBLE AS lam, lam AS lam_movie, lam AS lam_user
