SELECT facility_id, this.performance_year, this.mean_ratio,
       this.mean_ratio - max(other.mean_ratio) FILTER (other.performance_year = this.performance_year - 1)
           AS yearly_change,
       avg(other.mean_ratio) FILTER (this.performance_year - other.performance_year BETWEEN 0 AND 2) AS three_year_mean,
       count(*) AS years_reported,
       CASE WHEN count(*) > 1 THEN regr_slope(other.mean_ratio, other.performance_year) END AS trend_slope
FROM gold_hospital_scorecard this JOIN gold_hospital_scorecard other USING (facility_id)
GROUP BY facility_id, this.performance_year, this.mean_ratio
