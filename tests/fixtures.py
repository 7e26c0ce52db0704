"""Hand-sized feeds in the two message formats (made up for the tests)."""

VISIT_LINES = [
    "0|0|0,1000,www.site1.com,192.168.2.5,user1",
    "1|1|1,2000,www.site2.com,192.168.2.6,user3",
    "2|2|2,3000,www.site3.com,192.168.2.7,user1",
    "3|3|3,4000,www.site4.com,192.168.2.8,user4",
    "4|4|0,500,www.site1.com,192.168.2.9,user1",
]

ITEM_LINES = [
    "0|0|ABC,toys,1.5,150.0,true,1",
    "1|10|ABC,toys,1.5,80.0,true,2",
    "2|20|ABC,chairs,2.5,20.0,false,4",
    "3|30|ABC,chairs,3.5,300.0,false,4",
    "4|40|ABC,chairs,4.5,19.5,false,0",
    "5|50|ABC,chairs,5.5,90.0,false,9",
    "6|60|ABC,chairs,0.5,80.0,false,2",
    "7|70|ABC,chairs,7.5,85.0,false,7",
    "8|80|ABC,cots,8.5,100.0,true,1",
    "9|90|ABC,cots,9.5,100.5,true,2",
    "10|100|ABC,cycles,10.5,60.0,false,5",
    "11|110|XYZ,cots,11.5,10.0,true,3",
    "12|120|XYZ,toys,12.5,40.0,true,3",
    "13|130|MNO,cots,13.5,70.0,true,3",
    "14|140|MNO,toys,14.5,200.0,true,6",
    "15|150|MNO,chairs,15.5,30.0,false,6",
]
